"""Source and sink specifications: plain dicts that name a Spark data source and its arguments.

A source spec has ``format``, ``path``, optional ``options`` and optional ``schema``; a sink spec has
``format``, ``path``, ``mode`` (default ``error``), optional ``options`` and optional
``partition_by``. The format name goes to Spark unchanged, so every installed data source works.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import types as T

SAVE_MODES = ("append", "overwrite", "error", "errorifexists", "ignore")


def parse_schema(schema: Any) -> T.StructType | None:
    """A ``StructType`` from a ``StructType``, Spark's JSON schema form (text or dict) or a DDL string
    (DDL parsing needs an active SparkSession).

    Unknown type names are rejected with ``ValueError``. In the JSON form a missing ``metadata`` key
    is accepted and a missing ``nullable`` means nullable.
    """
    if schema is None or isinstance(schema, T.StructType):
        return schema
    if isinstance(schema, str):
        text = schema.strip()
        if not text.startswith("{"):
            try:
                parsed = T.DataType.fromDDL(text)
            except Exception as exc:
                raise ValueError(f"invalid schema {schema!r}: {exc}") from exc
            if not isinstance(parsed, T.StructType):
                raise ValueError(f"schema must describe a struct, got {parsed!r}")
            return parsed
        schema = json.loads(text)
    if not isinstance(schema, Mapping):
        raise ValueError(f"unsupported schema description: {schema!r}")
    fields = []
    for f in schema.get("fields", []):
        f = dict(f)
        f.setdefault("metadata", {})
        f.setdefault("nullable", True)
        fields.append(f)
    try:
        return T.StructType.fromJson({"type": "struct", "fields": fields})
    except Exception as exc:
        raise ValueError(f"invalid schema: {exc}") from exc


SOURCE_KEYS = ("format", "path", "schema", "options")
SINK_KEYS = ("format", "path", "mode", "options", "partition_by")


def _options(spec: Mapping[str, Any], reserved: tuple[str, ...]) -> dict[str, str]:
    """Option values as Spark expects them: text, with booleans written ``true``/``false``.

    Options may sit in an ``options`` mapping or directly in the spec next to ``format`` and
    ``path`` (``{"format": "csv", "header": true, "delimiter": ";"}``); explicit ``options`` win.
    """
    merged = {k: v for k, v in spec.items() if k not in reserved}
    merged.update(spec.get("options") or {})
    return {k: str(v).lower() if isinstance(v, bool) else str(v) for k, v in merged.items()}


def check_source_spec(spec: Mapping[str, Any]) -> dict[str, Any]:
    if not spec.get("format"):
        raise ValueError("a source needs a format")
    out = {k: spec.get(k) for k in SOURCE_KEYS}
    out["options"] = _options(spec, SOURCE_KEYS)
    out["schema"] = parse_schema(spec.get("schema"))
    return out


def check_sink_spec(spec: Mapping[str, Any]) -> dict[str, Any]:
    if not spec.get("format"):
        raise ValueError("a sink needs a format")
    if not spec.get("path"):
        raise ValueError("a sink needs a path")
    mode = str(spec.get("mode", "error")).lower()
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}")
    out = {k: spec.get(k) for k in SINK_KEYS}
    out["mode"] = mode
    out["options"] = _options(spec, SINK_KEYS)
    pb = spec.get("partition_by") or []
    out["partition_by"] = [pb] if isinstance(pb, str) else list(pb)
    return out

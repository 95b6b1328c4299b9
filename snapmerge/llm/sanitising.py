"""Find and mask personal data, and the terms that would give it away.

Mail addresses, IP addresses, card numbers and phone numbers follow fixed forms. Beside them, a term can
reveal who is meant: the pointwise mutual information of a term and a protected value, over the value's own
information content, is 1 if the term occurs with that value only and 0 if it tells nothing. Terms above a
threshold are generalised, or removed, in the texts that hold the value. Everything is plain DataFrame work.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmerge.workspace import scratch_folder

KINDS = ["email", "ip", "card", "phone"]
# Greedy parts are possessive where nothing after them could match less, and a match starts where a run of
# its characters does or the last match ended, so that long runs are read once.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What any text with a valid match contains.
HINTS = {"email": r"@", "ip": r"[0-9]\.[0-9]+\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){12}", "phone": r"\+[0-9]"}
CONTEXT_CHARS = 80
COMMON_WORDS = 2000
MIN_PLACES, MIN_PLACE_SHARE = 3, 0.5
GENERALISE_FROM, REMOVE_FROM = 0.6, 0.9
_BLOCK = 256
_PIECE_CHARS = 4096
_NOT_WORD = r"[^\p{L}\p{N}]+"
_SPAN = "array<struct<kind:string,start:bigint,end:bigint,value:string>>"


def _valid(span: Column) -> Column:
    value, digits = span["value"], F.regexp_replace(span["value"], "[^0-9]", "")
    parts_fit = F.forall(F.split(value, r"\."), lambda part: part.try_cast("double") <= 255)
    card = F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    return F.when(span["kind"] == "ip", parts_fit).when(span["kind"] == "card", card).when(span["kind"] == "phone", F.length(digits).between(9, 15)).otherwise(True)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once, also where ``use`` reads it for each element of an array."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of the number of each block of ``_BLOCK`` items. Blocks keep the work on long arrays from growing with their square."""
    return F.transform(F.sequence(F.lit(0), F.greatest(F.floor((F.size(items) - 1) / _BLOCK), F.lit(0)).cast("int")), use)


def _matches(text: Column, pattern: Column, kind: Column) -> Column:
    """Spans (code points, end exclusive) of a pattern's matches, from the lengths of what lies between them."""
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.expr(f"cast(array() as {_SPAN})").alias("spans"))

    def span(begin: Column, end: Column, value: Column) -> Column:
        return F.struct(kind.alias("kind"), begin.alias("start"), end.alias("end"), value.alias("value"))

    def add(done: Column, pair: Column) -> Column:
        begin = done["at"] + pair["gap"]
        end = begin + F.length(pair["value"])
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span(begin, end, pair["value"]))).alias("spans"))

    def moved(block: Column, by: Column) -> Column:
        return F.transform(block["spans"], lambda s: span(s["start"] + by, s["end"] + by, s["value"]))

    def joined(blocks: Column) -> Column:
        starts = F.aggregate(blocks, F.array(F.lit(0).cast("bigint")), lambda all, b: F.concat(all, F.array(F.element_at(all, -1) + b["at"])))
        return F.flatten(F.zip_with(blocks, F.slice(starts, F.lit(1), F.size(blocks)), moved))

    def placed(pairs: Column) -> Column:
        return _once(_blocks(pairs, lambda k: F.aggregate(F.slice(pairs, k * _BLOCK + 1, F.lit(_BLOCK)), start, add)), joined)

    values = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values))
    return _once(F.zip_with(gaps, values, lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value"))), placed)


def _replaced(text: Column, spans: Column, label: Callable[[Column], Column]) -> Column:
    """``text`` with ``label(span)`` in place of each span; of overlapping ones, those that end within earlier ones get none.

    ``spans`` are in order of their start.
    """

    def block(spans: Column, k: Column) -> Column:
        def end_before(n: Column) -> Column:
            return F.coalesce(F.array_max(F.slice(spans, F.lit(1), n)["end"]), F.lit(0).cast("bigint"))

        first, last = end_before(k * _BLOCK), (k + 1) * _BLOCK >= F.size(spans)
        end = F.when(last, F.length(text).cast("bigint")).otherwise(end_before((k + 1) * _BLOCK))
        part = F.struct(first.alias("from"), F.substring(text, first + 1, end - first).alias("text"))
        return _once(part, lambda part: filled(part, F.slice(spans, k * _BLOCK + 1, F.lit(_BLOCK))))

    def filled(part: Column, spans: Column) -> Column:
        def add(done: Column, span: Column) -> Column:
            between = F.substring(part["text"], done["at"] - part["from"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
            shown = F.when(span["end"] <= done["at"], "").otherwise(label(span))
            return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["text"], between, shown).alias("text"))

        start = F.struct(part["from"].alias("at"), F.lit("").alias("text"))
        rest = F.length(part["text"])
        return F.aggregate(spans, start, add, lambda done: F.concat(done["text"], F.substring(part["text"], done["at"] - part["from"] + 1, rest)))

    return _once(spans, lambda spans: F.array_join(_blocks(spans, lambda k: block(spans, k)), ""))


def form_spans(text: Column) -> Column:
    """All valid mail addresses, IP addresses, card and phone numbers of a text, by kind and place."""
    none = F.expr(f"cast(array() as {_SPAN})")
    found = [F.when(text.rlike(HINTS[k]), F.filter(_matches(text, F.lit(PATTERNS[k]), F.lit(k)), _valid)).otherwise(none) for k in KINDS]
    return F.concat(*found)


def _revealing_terms(texts: DataFrame, found: DataFrame, folder: str) -> DataFrame:
    """``value``, ``term`` and ``share`` of the value's information that the term discloses.

    ``found`` has a row for each distinct text with spans; each span has its surroundings. A pair counts if it
    is seen in at least three places, and not mostly in copies. Places differ in the words beside the value or
    in the rest of the text, so that a fixed signature counts once for each letter that it ends. A term far from
    the value counts once for each text.
    """
    spark = texts.sparkSession
    near = found.select("text_key", F.explode("near").alias("n")).select("text_key", "n.*")
    with_value = near.groupBy("value").agg(F.count("*").alias("mentions"), F.count_distinct("text_key").alias("with_value"))
    with_value.where(F.col("mentions") >= MIN_PLACES).drop("mentions").write.parquet(f"{folder}/values")
    with_value = spark.read.parquet(f"{folder}/values")
    # One row for each distinct text, so that copies do not make a term common.
    words = F.array_join(F.array_distinct(F.split(F.lower("text"), _NOT_WORD)), " ")
    distinct = texts.select(F.md5("text").alias("text_key"), words.alias("words")).groupBy("text_key").agg(F.first("words").alias("words"))
    total = F.lit(texts.select(F.md5("text")).distinct().count()).cast("double")
    terms = distinct.select(F.explode(F.split("words", " ")).alias("term"))
    terms.where("term <> ''").groupBy("term").agg(F.count("*").alias("with_term")).write.parquet(f"{folder}/counts")
    with_term = spark.read.parquet(f"{folder}/counts")
    # The most common words, as far as they are in too many texts to reveal even the most frequent value.
    most = F.greatest(F.coalesce(F.max("with_value"), F.lit(1)), F.lit(1))
    limit = with_value.select((total * F.pow(most / (total + 1), F.lit(GENERALISE_FROM))).alias("limit")).first()[0]
    common = with_term.where(F.col("with_term") > limit + 1).orderBy(F.desc("with_term"), "term").limit(COMMON_WORDS).agg(F.collect_list("term").alias("common"))

    sides = near.join(with_value, "value").select(
        "text_key", "value", F.split(F.lower("before"), _NOT_WORD).alias("b"), F.split(F.lower("after"), _NOT_WORD).alias("a")
    )  # the outermost word on either side may be cut, and is left out
    b, a = F.filter("b", lambda w: w != ""), F.filter("a", lambda w: w != "")
    sides = sides.select("text_key", "value", b.alias("b"), a.alias("a"))
    words = F.concat(F.slice("b", F.lit(2), F.greatest(F.size("b") - 1, F.lit(0))), F.slice("a", F.lit(1), F.greatest(F.size("a") - 1, F.lit(0))))
    beside = F.xxhash64(F.try_element_at("b", F.lit(-1)), F.try_element_at("a", F.lit(1)))
    mentions = sides.groupBy("text_key", "value").agg(F.collect_list(F.struct(beside.alias("beside"), words.alias("words"))).alias("mentions"))
    mentions = mentions.groupBy("text_key").agg(F.collect_list(F.struct("value", "mentions")).alias("values"))

    # Near copies mostly share the lowest and the highest hash of their runs of four words.
    spans = F.array_sort(F.transform("base", lambda s: F.struct(s["start"], s["end"])))
    outside = _replaced(F.col("text"), spans, lambda span: F.lit(" "))
    whole = found.select("text_key", "text", "base").join(mentions, "text_key").withColumn("words", F.split(F.lower(outside), _NOT_WORD))
    whole = whole.withColumn("runs", F.zip_with("words", F.slice("words", F.lit(2), F.size("words")), lambda v, w: F.xxhash64(v, w)))
    whole = whole.withColumn("runs", F.zip_with("runs", F.slice("runs", F.lit(3), F.size("runs")), lambda v, w: F.xxhash64(v, w)))
    whole = whole.crossJoin(F.broadcast(common)).withColumn("words", F.filter(F.array_except("words", "common"), lambda w: w != ""))
    whole = whole.select("text_key", "words", F.xxhash64(F.array_min("runs"), F.array_max("runs")).alias("origin"), F.explode("values").alias("v"))
    far = F.struct(F.array_min("v.mentions")["beside"].alias("beside"), F.array_except("words", F.flatten("v.mentions.words")).alias("words"))
    seen = whole.select("text_key", "origin", "v.value", F.explode(F.concat("v.mentions", F.array(far))).alias("m"))
    seen = seen.select("text_key", "value", F.xxhash64("origin", "m.beside").alias("place"), F.explode(F.array_distinct("m.words")).alias("term"))
    seen = seen.where("term <> ''")
    pairs = seen.groupBy("value", "term", "place").agg(F.count_distinct("text_key").alias("texts"))
    pairs = pairs.groupBy("value", "term").agg(F.count("*").alias("places"), F.sum("texts").alias("together"))
    pairs = pairs.where((F.col("places") >= MIN_PLACES) & (F.col("places") >= MIN_PLACE_SHARE * F.col("together"))).join(with_value, "value")
    pairs.write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")

    def share(with_term: str) -> Column:
        together = F.least("together", "with_value")
        return F.log(total * together / (F.col("with_value") * F.col(with_term))) / F.log((total + 1) / F.col("with_value"))

    return pairs.join(with_term, "term").select("value", "term", share("with_term").alias("share")).where(F.col("share") >= GENERALISE_FROM)


def spans_by_text(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``text_key`` (MD5), ``base`` and ``added`` spans of each distinct text that has any."""
    spark, folder = docs.sparkSession, scratch_folder(docs.sparkSession, "personal-data")
    texts = docs.select(F.col(text_column).alias("text")).where("text is not null")

    pieces = F.transform(F.sequence(F.lit(0), F.floor(F.length("text") / _PIECE_CHARS).cast("int")), lambda k: F.substring("text", k * _PIECE_CHARS + 1, F.lit(_PIECE_CHARS)))

    def near(pieces: Column, span: Column) -> Column:
        def cut(start: Column, n: Column) -> Column:
            k = F.floor(start / _PIECE_CHARS).cast("int")
            return F.substring(F.concat(F.get(pieces, k), F.coalesce(F.get(pieces, k + 1), F.lit(""))), start % _PIECE_CHARS + 1, n)

        before = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
        return F.struct(
            span["value"].alias("value"), cut(before, span["start"] - before).alias("before"), cut(span["end"], F.lit(CONTEXT_CHARS)).alias("after")
        )

    spans = texts.withColumn("base", form_spans(F.col("text"))).where(F.size("base") > 0)
    spans = spans.select(F.md5("text").alias("text_key"), "text", "base", _once(pieces, lambda p: F.transform("base", lambda s: near(p, s))).alias("near"))
    spans.groupBy("text_key").agg(*(F.first(c).alias(c) for c in ("text", "base", "near"))).write.parquet(f"{folder}/base")
    found = spark.read.parquet(f"{folder}/base")

    _revealing_terms(texts, found, folder).write.parquet(f"{folder}/terms")
    terms = spark.read.parquet(f"{folder}/terms")
    values = found.select("text_key", F.explode("base").alias("s")).select("text_key", F.col("s.value").alias("value"))
    risky = values.join(terms, "value").groupBy("text_key", "term").agg(F.max("share").alias("share"))
    by_share = F.when(F.col("share") >= REMOVE_FROM, "removed").otherwise("term")
    risky.groupBy("text_key", by_share.alias("kind")).agg(F.array_join(F.sort_array(F.collect_set("term")), "|").alias("words")).write.parquet(f"{folder}/risky")
    risky = spark.read.parquet(f"{folder}/risky")

    keyed = found.select("text_key", "text").join(risky, "text_key")
    whole_word = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.col("words"), F.lit(r")(?![\p{L}\p{N}])"))
    added = keyed.select("text_key", "kind", _matches(F.col("text"), whole_word, F.col("kind")).alias("spans"))
    added = added.groupBy("text_key").agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("added"))
    apart = F.filter("added", lambda t: ~F.exists("base", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    none = F.expr(f"cast(array() as {_SPAN})")
    spans = found.drop("text", "near").join(added, "text_key", "left").select("text_key", "base", F.coalesce(apart, none).alias("added"))
    spans.write.parquet(f"{folder}/spans")  # read from a file, a text with very many copies can be split where it is joined
    return spark.read.parquet(f"{folder}/spans")


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``base`` and ``added`` spans (kind, start, end in code points, value) of each row.

    Null and empty texts have none. ``added`` holds terms that reveal a value of ``base``: ``removed`` ones
    nearly name it, ``term`` ones narrow it down. Repeated rows each get their spans.
    """
    found, none = spans_by_text(docs, text_column), F.expr(f"cast(array() as {_SPAN})")
    keyed = docs.select(F.col(id_column).alias("doc_id"), F.md5(text_column).alias("text_key"))
    return keyed.join(found, "text_key", "left").select("doc_id", F.coalesce("base", none).alias("base"), F.coalesce("added", none).alias("added"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_personal_data(docs: DataFrame, text_column: str = "text", length_column: str = "n_chars") -> DataFrame:
    """``docs`` with personal data replaced by its kind in brackets, as ``[email]``; ``removed`` terms vanish.

    ``length_column``, if there, gets the new length of changed texts. All else, and the row count, stays.
    """
    spans, key = "_spans_of_text", "_key_of_text"
    while {spans, key} & set(docs.columns):
        spans, key = f"_{spans}", f"_{key}"
    ordered = F.array_sort(F.transform(F.concat("base", "added"), lambda s: F.struct(s["start"], s["end"], s["kind"])))
    masks = spans_by_text(docs, text_column).select(F.col("text_key").alias(key), ordered.alias(spans))

    def label(span: Column) -> Column:
        return F.when(span["kind"] == "removed", "").otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))

    joined = docs.withColumn(key, F.md5(text_column)).join(masks, key, "left")
    found = F.col(spans).isNotNull()
    joined = joined.withColumn(text_column, F.when(found, _replaced(F.col(text_column), F.col(spans), label)).otherwise(F.col(text_column)))
    if length_column in docs.columns:
        new = F.when(found, F.length(text_column)).otherwise(F.col(length_column))
        joined = joined.withColumn(length_column, new.cast(docs.schema[length_column].dataType))
    return joined.select(*docs.columns)

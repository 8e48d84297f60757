"""Personal data in texts: known forms, and others that turn up in the same places.

Fixed patterns find e-mail addresses, IP addresses, card numbers and phone
numbers. Those seeds then teach the words that introduce them ("tel", "card
no"): seeds lend confidence to the words before them, and confident words lend
it to other values that they introduce, round by round. Values that reach the
threshold are personal data too, though no fixed pattern fits them.

Everything is built from Spark's own functions and joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helpmatch.llm.text import read, store

KINDS = ("email", "ip", "card", "phone")

# Each pattern can start only where a run of its characters starts (or where the
# last match ended), and gives nothing back, so long texts take linear time.
_FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Values that may be personal data, given the right word before them.
_LOOSE = (r"""(?<![^\s@<>()"',;:])[^\s@<>()"',;:]++@[^\s@<>()"',;:]++"""
          r"|(?<![\p{L}0-9])\+?\(?[0-9](?:[ ().-]{0,2}+[0-9]){6,}+")
_SPANS = "array<struct<start:int,end:int,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits of ``value`` have the checksum of card numbers."""
    digits = F.reverse(_digits(value))
    doubled = F.array(*[F.lit(d) for d in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)])
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(digits)), F.lit(0),
        lambda sum_, i: sum_ + F.when(i % 2 == 0, doubled[digits.substr(i, F.lit(1)).cast("int")])
        .otherwise(digits.substr(i, F.lit(1)).cast("int")))
    return total % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = r"0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"^{part}(\.{part}){{3}}$")
    if kind == "card":
        return _luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def _located(found: Column, gaps: Column) -> Column:
    """Start, end and value of each match, from the matches and the texts between them."""
    pairs = F.zip_with(F.slice(gaps, 1, F.size(found)), found,
                       lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + pair["gap"]
        end = start + F.length(pair["value"])
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(
            F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))))
            .cast(_SPANS).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    return F.aggregate(pairs, start, add)["spans"]


def _with_matches(rows: DataFrame, text: str, patterns: dict[str, str]) -> DataFrame:
    """Add a column of located matches for each named pattern; null texts have none."""
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = rows.withColumns({f"_{name}": F.regexp_extract_all(body, F.lit(p), F.lit(0))
                             for name, p in patterns.items()})
    rows = rows.withColumns({f"_{name}_gaps": F.when(F.size(f"_{name}") > 0, F.split(body, p, -1))
                             for name, p in patterns.items()})
    rows = rows.withColumns({name: F.when(
        F.size(f"_{name}") > 0, _located(F.col(f"_{name}"), F.col(f"_{name}_gaps")))
        .otherwise(F.array().cast(_SPANS)) for name in patterns})
    return rows.drop(*[f"_{n}{end}" for n in patterns for end in ("", "_gaps")])


def _kinds_of(value: Column) -> Column:
    """The first kind of which ``value`` as a whole is a valid case, else null."""
    return F.coalesce(*[F.when(value.rlike(f"^(?:{_FORMS[k]})$") & _valid(k, value), F.lit(k))
                        for k in KINDS])


def _fits(kind: Column, value: Column) -> Column:
    """Whether a value of no known form could still be of ``kind``."""
    digits = F.length(_digits(value))
    return (F.when(kind == "email", value.contains("@"))
            .when(value.contains("@"), False)
            .when(kind == "ip", value.rlike(r"^[0-9]+([. -]+[0-9]+){3}$"))
            .when(kind == "card", digits.between(13, 19))
            .otherwise(digits.between(7, 15)))


def _seeds(kind: str, matches: Column) -> Column:
    """The valid matches of one kind as spans."""
    valid = F.filter(matches, lambda m: _valid(kind, m["value"]))
    return F.transform(valid, lambda m: F.struct(
        F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))


def learned_values(candidates: DataFrame, rounds: int = 3, min_support: float = 8.0,
                   min_confidence: float = 0.9) -> DataFrame:
    """(word, value, kind) of values that confident words introduce.

    ``candidates`` holds ``word``, ``value`` and ``seed`` (its kind or null).
    A word's confidence in a kind is the share of that kind in all confidence
    of the values it introduces, if they add up to ``min_support``; a value's
    is that of its best word. Each round passes it on once.
    """
    edges = store(candidates.groupBy("word", "value").agg(F.max("seed").alias("seed")), "edges")
    seeds = edges.where("seed is not null").select("value", F.col("seed").alias("kind"),
                                                   F.lit(1.0).alias("confidence")).distinct()
    unknown = edges.where("seed is null").select("word", "value")
    believed = seeds
    for _ in range(rounds):
        weights = edges.select("word", "value").join(believed, "value").groupBy("word", "kind").agg(
            F.sum("confidence").alias("weight"))
        total = weights.groupBy("word").agg(F.sum("weight").alias("total"))
        words = weights.join(total, "word").where(
            (F.col("weight") >= min_support)
            & (F.col("weight") >= min_confidence * F.col("total"))).select(
            "word", "kind", (F.col("weight") / F.col("total")).alias("confidence"))
        found = store(unknown.join(words, "word").where(_fits(F.col("kind"), F.col("value"))),
                      "learned")
        believed = seeds.unionByName(found.groupBy("value", "kind").agg(
            F.max("confidence").alias("confidence")))
    return found.select("word", "value", "kind").distinct()


def with_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       **learning) -> DataFrame:
    """Add ``base_spans`` and ``spans`` (kind, start, end) to every row.

    Positions count code points, ends are exclusive; spans are ordered by kind
    (as in ``KINDS``), then start. ``base_spans`` have a known form; ``spans``
    also has the learned ones, which never overlap those. Null and empty texts
    have none. Rows that repeat an id and text get the same spans, and null ids
    are no exception. All other columns stay as they are.
    """
    key = F.xxhash64(F.col(text_col).cast("string"))
    loose = _with_matches(docs.select(F.col(id_col).alias("_id"), key.alias("_key"),
                                      F.col(text_col).cast("string").alias("_text")),
                          "_text", {"_loose": _LOOSE})
    before = F.col("_text").substr(F.greatest(F.col("m.start") - 39, F.lit(1)),
                                   F.least(F.col("m.start"), F.lit(40)))
    candidates = store(
        loose.where(F.size("_loose") > 0)
        .select("_id", "_key", "_text", F.explode("_loose").alias("m"))
        .select("_id", "_key", "m.start", "m.end", "m.value",
                F.lower(F.regexp_extract(before, r"(\p{L}+)[^\p{L}0-9]{0,4}$", 1)).alias("word"))
        .where("word != ''").withColumn("seed", _kinds_of(F.col("value"))), "candidates")
    extra = (candidates.where("seed is null")
             .join(learned_values(candidates, **learning), ["word", "value"])
             .groupBy("_id", "_key").agg(F.collect_set(F.struct("kind", "start", "end")).alias("_more")))

    names = {f"_{kind}_at": _FORMS[kind] for kind in KINDS}
    rows = _with_matches(docs.withColumn("_key", key), text_col, names)
    base = reduce(F.concat, [_seeds(kind, F.col(f"_{kind}_at")) for kind in KINDS])
    rows = rows.withColumn("base_spans", base).drop(*names)
    joined = rows.join(extra, rows[id_col].eqNullSafe(extra["_id"])
                       & (rows["_key"] == extra["_key"]), "left").drop(
        extra["_id"], extra["_key"], rows["_key"])
    new = F.filter("_more", lambda m: ~F.exists(
        "base_spans", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    place = F.array(*[F.lit(k) for k in KINDS])
    ordered = F.transform(F.array_sort(F.transform(
        F.concat("base_spans", new), lambda s: F.struct(
            F.array_position(place, s["kind"]).alias("place"), s["start"].alias("start"),
            s["end"].alias("end")))),
        lambda s: F.struct(F.element_at(place, s["place"].cast("int")).alias("kind"),
                           s["start"].alias("start"), s["end"].alias("end")))
    return joined.withColumn("spans", F.when(F.size("_more") > 0, ordered).otherwise(
        F.col("base_spans"))).drop("_more")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets."""
    in_order = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def replace(done: Column, span: Column) -> Column:
        # A span that overlaps the last one extends it.
        gap = text.substr(done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        mark = F.when(span["start"] >= done["at"], F.concat(F.lit("<"), span["kind"], F.lit(">")))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.concat(done["out"], gap, F.coalesce(mark, F.lit(""))).alias("out"))

    return F.when(F.size(spans) > 0, F.aggregate(
        in_order, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), replace,
        lambda done: F.concat(done["out"], text.substr(done["at"] + 1, F.length(text))))
    ).otherwise(text)


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("bigint")


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Where every document holds personal data, and how much of each kind has a known form."""
    found = with_personal_data(read(spark, tables, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        *[_count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_listed("base_spans"), 256).alias("base_sha256"), _listed("spans").alias("spans"))

r"""Personal data in texts: fixed formats, and identifiers learned from the words before them.

E-mail addresses, IP addresses, payment cards and phone numbers are found by their format. Other
identifiers (access tokens, passwords, account codes) have no format of their own, but stand behind the
same words. They are found by bootstrapping: seed values induce lexical patterns, which are the word and
the marks right before a value; patterns and values form a graph over the whole corpus, in which a pattern
is as trustworthy as its values and a value as its best pattern; after some rounds every value behind a
trusted pattern counts as an identifier. Seed values count as identifiers wherever they stand.

Everything runs as DataFrame expressions. One pass over the texts keeps only positions and candidates;
the graph works on those. Positions count code points from 0, and ends are exclusive.

Defined results for odd rows: null and empty texts hold nothing, repeated rows are handled one by one,
and columns of any name pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesgrid.llm.storage import stored

LOCAL = r"[A-Za-z0-9._%+-]"
#: Formats in the order in which spans with equal starts are listed. They are written so that a search
#: passes each character a bounded number of times, whatever the text.
FORMATS: dict[str, str] = {
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = [*FORMATS, "identifier"]
#: Runs of letters, digits, hyphens and underscores with a digit, of eight characters or more.
CANDIDATE = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{8,}+"
CONTEXT = r"([A-Za-z]+[^A-Za-z0-9\n]{1,4})$"
#: Values that are taken for secrets without any context: long hexadecimal numbers with letters and digits.
SEED = r"^(?=.*[0-9])(?=.*[a-f])[0-9a-f]{16,}$"
ROUNDS = 3
TRUSTED = 0.6
BLOCK = 512


def running_starts(lengths: Column) -> Column:
    """Sum of all earlier lengths for each element, summed by blocks so that long lists stay cheap."""
    none = F.array().cast("array<bigint>")

    def sums(values: Column, first: Column) -> Column:
        start = F.struct(first.cast("bigint").alias("at"), none.alias("out"))
        return F.aggregate(values, start, lambda s, x: F.struct((s["at"] + x).alias("at"), F.concat(s["out"], F.array(s["at"])).alias("out")), lambda s: s["out"])

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / BLOCK).cast("int")), lambda b: F.slice(lengths, b * BLOCK + 1, BLOCK))
    totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0).cast("bigint"), lambda s, x: s + x))
    return F.flatten(F.zip_with(blocks, sums(totals, F.lit(0)), sums))


def with_matches(rows: DataFrame, patterns: list[str]) -> DataFrame:
    """``rows`` with a column ``match_<n>`` for each pattern: ``start, end, value, before`` of its matches in ``text``.

    ``before`` ends the text between a match and the one before it. The steps are columns of their own, so
    that every search runs once, and texts without a match are not cut.
    """
    numbers = range(len(patterns))
    rows = rows.withColumns({f"found_{n}": F.regexp_extract_all("text", F.lit(patterns[n]), F.lit(0)) for n in numbers})
    rows = rows.withColumns({f"gap_{n}": F.when(F.size(f"found_{n}") > 0, F.split("text", patterns[n], -1)) for n in numbers})
    steps = {}
    for n in numbers:
        lengths = F.zip_with(f"gap_{n}", f"found_{n}", lambda g, m: F.length(g).cast("bigint") + F.coalesce(F.length(m), F.lit(0)))
        steps[f"step_{n}"] = F.when(F.size(f"found_{n}") > 0, lengths)
    rows = rows.withColumns(steps)
    rows = rows.withColumns({f"at_{n}": F.when(F.size(f"found_{n}") > 0, running_starts(F.col(f"step_{n}"))) for n in numbers})

    def spans(n: int) -> Column:
        both = F.zip_with(f"found_{n}", F.slice(f"gap_{n}", 1, F.size(f"found_{n}")), lambda m, g: F.struct(m.alias("value"), g.alias("gap")))
        return F.zip_with(both, F.slice(f"at_{n}", 1, F.size(f"found_{n}")), lambda m, at: F.struct(
            (at + F.length(m["gap"])).alias("start"), (at + F.length(m["gap"]) + F.length(m["value"])).alias("end"),
            m["value"].alias("value"), F.right(m["gap"], F.lit(40)).alias("before")))

    empty = F.array().cast("array<struct<start: bigint, end: bigint, value: string, before: string>>")
    rows = rows.withColumns({f"match_{n}": F.when(F.size(f"found_{n}") > 0, spans(n)).otherwise(empty) for n in numbers})
    return rows.drop(*[f"{name}_{n}" for name in ("found", "gap", "step", "at") for n in numbers])


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    places = F.split(F.reverse(digits), "")
    worth = F.transform(places, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(worth, F.lit(0), lambda s, x: s + x) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        return passes_luhn(digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def valid_spans(number: int, kind: str) -> Column:
    """``start, kind, end`` of the matches of one format that are valid; ``kind`` is its place in ``KINDS``."""
    valid = F.filter(f"match_{number}", lambda m: is_valid(kind, m["value"]))
    return F.transform(valid, lambda m: F.struct(m["start"].alias("start"), F.lit(number).alias("kind"), m["end"].alias("end")))


def trusted_patterns(edges: DataFrame) -> DataFrame:
    """``pattern`` values that mostly stand before identifiers.

    ``edges`` has each ``pattern`` and ``value`` pair of the corpus once, with ``seed`` as 1 or 0.
    """
    def trust(scored: DataFrame) -> DataFrame:
        return scored.groupBy("pattern").agg((F.sum("score") / (F.count("*") + 1)).alias("trust"))

    patterns = trust(edges.withColumn("score", F.col("seed").cast("double")))
    for _ in range(ROUNDS - 1):
        values = edges.join(patterns, "pattern").groupBy("value").agg(F.greatest(F.max("seed").cast("double"), F.max("trust")).alias("score"))
        patterns = stored(trust(edges.join(values, "value")), "patterns")
    return patterns.filter(F.col("trust") >= TRUSTED).select("pattern")


def find_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """``row`` (the columns of ``documents`` without ``text``), ``base`` and ``spans``.

    Both lists hold ``start, kind, end``; ``spans`` has the learned identifiers besides the base.
    """
    whole = F.coalesce(documents[text], F.lit(""))
    return _with_spans(documents.select(F.struct(*[documents[f"`{c}`"] for c in documents.columns if c != text]).alias("row"), whole.alias("text")), keep_text=False)


def _with_spans(rows: DataFrame, keep_text: bool) -> DataFrame:
    kept = ["row", "text"] if keep_text else ["row"]
    base = F.array_sort(F.concat(*[valid_spans(n, kind) for n, kind in enumerate(FORMATS)]))
    read = with_matches(rows, [*FORMATS.values(), CANDIDATE]).select(*kept, base.alias("base"), F.col(f"match_{len(FORMATS)}").alias("found"))
    free = F.filter("found", lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    candidates = F.transform(free, lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), F.lower(F.regexp_extract(m["before"], CONTEXT, 1)).alias("pattern"),
        F.xxhash64(m["value"]).alias("value"), m["value"].rlike(SEED).cast("int").alias("seed")))
    read = stored(read.select(F.monotonically_increasing_id().alias("number"), *kept, "base", candidates.alias("candidates")), "spans")

    listed = read.select("number", F.inline("candidates")).filter("pattern <> ''")
    edges = stored(listed.groupBy("pattern", "value").agg(F.max("seed").alias("seed")), "edges")
    learned = listed.filter("seed = 0").join(trusted_patterns(edges), "pattern").groupBy("number").agg(
        F.collect_list(F.struct("start", F.lit(len(FORMATS)).alias("kind"), "end")).alias("learned"))
    seeds = F.transform(F.filter("candidates", lambda c: c["seed"] == 1), lambda c: F.struct(c["start"], F.lit(len(FORMATS)).alias("kind"), c["end"]))
    more = F.concat(seeds, F.coalesce("learned", F.array().cast("array<struct<start: bigint, kind: int, end: bigint>>")))
    spans = F.when(F.size(more) == 0, F.col("base")).otherwise(F.array_sort(F.concat("base", more)))
    return read.join(learned, "number", "left").select(*kept, "base", spans.alias("spans"))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def mask_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with every span replaced by its kind in brackets, such as ``[EMAIL]``. Null texts stay null."""
    found = _with_spans(documents.select(F.struct("*").alias("row"), F.coalesce(documents[text], F.lit("")).alias("text")), keep_text=True)
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    # a span that begins inside an earlier one only lengthens what is cut out
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))
    masked = F.aggregate("spans", start, lambda s, x: F.struct(
        F.greatest(s["at"], x["end"]).alias("at"),
        F.when(x["start"] < s["at"], s["out"]).otherwise(F.concat(s["out"], F.substring(F.col("text"), (s["at"] + 1).cast("int"), (x["start"] - s["at"]).cast("int")), F.get(names, x["kind"]))).alias("out"),
    ), lambda s: F.concat(s["out"], F.substring(F.col("text"), (s["at"] + 1).cast("int"), F.length("text"))))
    clean = F.when(F.col("row")[text].isNotNull(), F.when(F.size("spans") > 0, masked).otherwise(F.col("text")))
    return found.select(*[clean.alias(c) if c == text else F.col("row")[c].alias(c) for c in documents.columns])


def personal_data_report(documents: DataFrame) -> DataFrame:
    """``doc_id``, counts of the fixed formats, a digest of their spans, and all spans as text."""
    found = find_personal_data(documents.select("doc_id", "text"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, n))).cast("bigint").alias(f"n_{kind}") for n, kind in enumerate(FORMATS)]
    return found.select("row.doc_id", *counts, F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))

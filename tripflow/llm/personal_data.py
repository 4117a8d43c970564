"""Personal identifiers in text: fixed forms, and others learned from the words before them.

Mail addresses, IP addresses, card and phone numbers have forms that a pattern
and a checksum can tell. They serve as seeds: one or two words that stand before
many different seeds are a lexical pattern, and what else looks like an identifier
(one word with digits, or several in a row) and follows such a pattern is taken
for one too. What was found so supports further patterns, round by round until
nothing new turns up, and only patterns that lead to identifiers nearly always
count. All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sinks import cut_lineage
from .frames import read_table, without

KINDS = ("email", "ip", "card", "phone")

# Forms of the identifiers. Possessive quantifiers and the look back to the
# start of a run keep matching linear in texts that are one long run.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Four numbers of at most 255, leading zeros allowed.
_IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.|$)){4}$"
# A word that holds a digit or an at sign.
_IDENTIFIER = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
_CONTEXT = r"(\S+)\s+(\S+)\s*$"

# A pattern needs this many different known identifiers and this share of them among what follows it.
LEAST_SEEDS, CONFIDENCE = 5, 0.9
# Identifiers shorter than this are too common to learn (counts, versions).
LEAST_LENGTH = 6
_BLOCK = 128


def _running_sums(lengths: Column) -> Column:
    """Running sums of an array, block by block so that long arrays aren't copied for every element."""
    none = F.array().cast("array<long>")

    def block(b: Column) -> Column:
        base = F.aggregate(F.slice(lengths, F.lit(1), b * _BLOCK), F.lit(0).cast("long"), lambda a, x: a + x)
        return F.aggregate(
            F.slice(lengths, b * _BLOCK + 1, F.lit(_BLOCK)),
            F.struct(base.alias("at"), none.alias("out")),
            lambda a, x: F.struct((a["at"] + x).alias("at"), F.concat(a["out"], F.array(a["at"] + x)).alias("out")),
            lambda a: a["out"],
        )

    blocks = F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / _BLOCK).cast("int"))
    return F.when(F.size(lengths) > 0, F.flatten(F.transform(blocks, block))).otherwise(none)


def _with_matches(df: DataFrame, text: Column, pattern: str, when: Column, out: str) -> DataFrame:
    """Add array ``out`` of ``start``, ``end`` (code points, end exclusive), ``value`` and ``before``.

    The text between matches gives their places: splitting at the pattern and
    extracting it see the same matches. ``before`` is the text before the match
    from the match before the last on, its last 80 characters at most, and
    ``gap`` says whether more than white space parts it from the previous match.
    """
    none = F.array().cast("array<string>")
    df = df.withColumn("__gaps", F.when(when, F.split(text, pattern, -1)).otherwise(none)).withColumn(
        "__hits", F.when(when, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(none)
    )
    steps = F.transform("__hits", lambda m, i: (F.length(m) + F.length(F.get("__gaps", i))).cast("long"))
    df = df.withColumn("__steps", steps).withColumn("__ends", _running_sums(F.col("__steps")))

    def tail(c: str, i: Column) -> Column:
        return F.when(i >= 0, F.right(F.get(c, F.greatest(i, F.lit(0))), F.lit(80))).otherwise("")

    def before(i: Column) -> Column:
        parts = [tail("__gaps", i - 2), tail("__hits", i - 2), tail("__gaps", i - 1), tail("__hits", i - 1), tail("__gaps", i)]
        return F.right(F.concat(*parts), F.lit(80))

    spans = F.transform(
        "__hits",
        lambda m, i: F.struct(
            (F.get("__ends", i) - F.length(m)).alias("start"),
            F.get("__ends", i).alias("end"),
            m.alias("value"),
            before(i).alias("before"),
            ((i == 0) | F.get("__gaps", i).rlike(r"\S")).alias("gap"),
        ),
    )
    return df.withColumn(out, spans).drop("__gaps", "__hits", "__steps", "__ends")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(_IP_PARTS)
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _checked(number: int, kind: str) -> Column:
    """The kind's matches that pass its check, marked with the kind's number."""
    return F.transform(
        F.filter(f"__{kind}", lambda s: _valid(kind, s["value"])),
        lambda s: F.struct(F.lit(number).alias("kind"), *[s[c].alias(c) for c in ("start", "end", "value", "before")]),
    )


def find_spans(df: DataFrame, text: str) -> DataFrame:
    """Replace ``text`` by ``base`` (spans of the fixed forms, with their kind's number) and ``other``.

    ``other`` holds the remaining words with a digit or an at sign, neighbouring
    ones as one span, so that numbers written in groups stay whole. Of a kind's
    matches, taken from the left without overlap, those that fail its check go.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    df = df.withColumn("__digit", t.rlike("[0-9]")).withColumn("__at", t.contains("@"))
    there = {"email": F.col("__at"), "ip": F.col("__digit"), "card": F.col("__digit"), "phone": F.col("__digit") & t.contains("+")}
    for kind in KINDS:
        df = _with_matches(df, t, PATTERNS[kind], there[kind], f"__{kind}")
    df = _with_matches(df, t, _IDENTIFIER, F.col("__digit") | F.col("__at"), "__words")
    base = F.concat(*[_checked(n, kind) for n, kind in enumerate(KINDS)])
    df = df.withColumn("base", base)
    free = F.transform("__words", lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    df = df.withColumn("__free", free)

    def follows(i: Column) -> Column:
        """Whether word ``i`` goes on with the run of the word before it."""
        both = F.get("__free", i) & F.get("__free", F.greatest(i - 1, F.lit(0)))
        return F.coalesce(both & ~F.get("__words", i)["gap"], F.lit(False))

    places = F.transform("__words", lambda s, i: i)
    df = df.withColumn("__first", F.filter(places, lambda i: F.get("__free", i) & ~follows(i)))
    df = df.withColumn("__last", F.filter(places, lambda i: F.get("__free", i) & ~follows(i + 1)))

    def run(first: Column, n: Column) -> Column:
        last = F.get("__last", n)
        words = F.transform(F.slice("__words", first + 1, last - first + 1), lambda s: s["value"])
        start = F.get("__words", first)
        return F.struct(
            start["start"].alias("start"),
            F.get("__words", last)["end"].alias("end"),
            F.array_join(words, " ").alias("value"),
            start["before"].alias("before"),
        )

    other = F.filter(F.transform("__first", run), lambda s: F.length(F.replace(s["value"], F.lit(" "), F.lit(""))) >= LEAST_LENGTH)
    added = ["__digit", "__at", "__words", "__free", "__first", "__last", *[f"__{k}" for k in KINDS]]
    return df.withColumn("other", other).drop(text, *added)


def _contexts(before: Column) -> Column:
    """The last word before a place and the last two, in lower case; only those that are there."""
    one = F.regexp_extract(before, r"(\S+)\s*$", 1)
    two = F.concat_ws(" ", F.regexp_extract(before, _CONTEXT, 1), F.regexp_extract(before, _CONTEXT, 2))
    return F.transform(F.filter(F.array(one, two), lambda c: F.length(c) > 1), lambda c: F.xxhash64(F.lower(c)))


def learned_identifiers(found: DataFrame) -> DataFrame:
    """Identifiers that follow a trusted pattern: ``key``, ``kind``, ``start``, ``end``.

    ``found`` has ``key``, ``base`` and ``other``. Seeds score 1. A pattern's
    trust in a kind is the sum of its distinct instances' scores for that kind,
    divided by the number of its instances with one doubtful instance added.
    What follows a trusted pattern joins the known instances, scored by its
    patterns together, and so lets further patterns be trusted. This goes on
    until a round finds nothing new. Scores shrink with every step away from
    the seeds, so patterns far from them need ever more instances.
    """
    seeds = found.select(F.explode("base").alias("s")).select(
        F.explode(_contexts(F.col("s.before"))).alias("pattern"), F.col("s.kind").alias("kind"), F.xxhash64("s.value").alias("value")
    )
    others = found.select("key", F.explode("other").alias("s")).select(
        "key", F.explode(_contexts(F.col("s.before"))).alias("pattern"), F.xxhash64("s.value").alias("value"), "s.start", "s.end"
    )
    edges = seeds.distinct().unionByName(others.select("pattern", F.lit(None).cast("int").alias("kind"), "value").distinct())
    # A pattern with fewer instances than this can never be trusted.
    instances = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("instances")).where(F.col("instances") >= LEAST_SEEDS)
    edges = cut_lineage(edges.join(instances, "pattern"))
    unknown = edges.where(F.col("kind").isNull()).drop("kind")
    gains = edges.where(F.col("kind").isNotNull()).withColumn("score", F.lit(1.0))
    support, known = None, None
    while True:
        gained = gains.groupBy("pattern", "instances", "kind").agg(F.count(F.lit(1)).alias("known"), F.sum("score").alias("score"))
        support = gained if support is None else support.unionByName(gained)
        support = cut_lineage(support.groupBy("pattern", "instances", "kind").agg(F.sum("known").alias("known"), F.sum("score").alias("score")))
        trust = F.col("score") / (F.col("instances") + 1)
        trusted = support.where((F.col("known") >= LEAST_SEEDS) & (trust >= CONFIDENCE)).select("pattern", "kind", trust.alias("trust"))
        sure = 1 - F.exp(F.sum(F.log1p(-F.col("trust"))))
        new = unknown.join(trusted, "pattern").groupBy("value", "kind").agg(sure.alias("score"))
        new = new.groupBy("value").agg(F.max(F.struct("score", "kind")).alias("b")).select("value", "b.kind", "b.score")
        new = cut_lineage(new if known is None else new.join(known, "value", "left_anti"))
        known = new if known is None else known.unionByName(new)
        if new.isEmpty():
            break
        gains = unknown.join(new, "value")
    places = others.join(trusted.select("pattern").distinct(), "pattern", "left_semi").select("key", "value", "start", "end").distinct()
    return places.join(known, "value").select("key", "kind", "start", "end")


def personal_spans(df: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal identifiers of every row: ``id_col``, ``key``, ``base`` and ``spans``.

    Both are arrays of ``kind`` (number in ``KINDS``), ``start`` and ``end`` in
    code points, end exclusive, by kind and start; ``spans`` adds what lexical
    patterns discover to ``base``. Null and empty texts have none. Repeated
    rows have the same ``key`` and the same spans.
    """
    rows = df.select(F.col(id_col), F.xxhash64(F.col(id_col), F.col(text)).alias("key"), F.col(text).alias("__text"))
    found = cut_lineage(find_spans(rows, "__text"))
    added = (
        learned_identifiers(found.where(F.size("base") + F.size("other") > 0))
        .groupBy("key")
        .agg(F.collect_set(F.struct("kind", "start", "end")).alias("added"))
    )
    base = F.transform("base", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.join(added, "key", "left").select(
        id_col,
        "key",
        base.alias("base"),
        F.when(F.col("added").isNull(), base).otherwise(F.array_sort(F.concat(base, "added"))).alias("spans"),
    )


def redact(df: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with each personal identifier in ``text`` replaced by its kind, as in ``<EMAIL>``.

    Overlapping identifiers become one mark, that of the first. Other columns
    and texts without identifiers stay as they are.
    """
    df = without(df, ["__key", "__spans"])
    spans = personal_spans(df, id_col, text).where(F.size("spans") > 0)
    spans = spans.select(F.col("key").alias("__key"), F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"]))).alias("__spans"))
    joined = df.withColumn("__key", F.xxhash64(F.col(id_col), F.col(text))).join(spans.dropDuplicates(["__key"]), "__key", "left")
    marks = F.array(*[F.lit(f"<{k.upper()}>") for k in KINDS])
    t = F.col(text)
    cut = F.aggregate(
        "__spans",
        F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("out")),
        lambda a, s: F.when(
            s["start"] >= a["at"],
            F.struct(
                s["end"].alias("at"),
                F.concat(a["out"], F.array(F.substring(t, (a["at"] + 1).cast("int"), (s["start"] - a["at"]).cast("int")), F.get(marks, s["kind"]))).alias("out"),
            ),
        ).otherwise(F.struct(F.greatest(a["at"], s["end"]).alias("at"), a["out"].alias("out"))),
        lambda a: F.concat(F.array_join(a["out"], ""), F.substring(t, (a["at"] + 1).cast("int"), F.length(t))),
    )
    clean = F.when(F.col("__spans").isNull(), t).otherwise(cut)
    return joined.withColumn(text, clean).select(*[F.col(f"`{c}`") for c in df.columns])


def _written(spans: str) -> Column:
    name = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(name, s["kind"]), s["start"], s["end"])), ",")


def _count(number: int) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == number)).cast("long").alias(f"n_{KINDS[number]}")


def personal_data_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Personal identifiers of each document: counts and digest of the fixed forms, and all spans."""
    found = personal_spans(read_table(spark, root, "documents"))
    return found.select("doc_id", *[_count(n) for n in range(len(KINDS))], F.sha2(_written("base"), 256).alias("base_sha256"), _written("spans").alias("spans"))

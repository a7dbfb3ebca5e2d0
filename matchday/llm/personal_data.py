"""Find and sanitise personal data: patterns, and terms that give the person away.

Addresses, card and phone numbers and secret keys are found by patterns. Removing them is not enough when
a text still names what always stands beside them, so the corpus is asked how much each
term tells about each protected value. By its co-occurrence in lines, a term has a
pointwise mutual information with the value; divided by the value's own information, 1
means that the term identifies it. Terms above a threshold go too, in the documents that
hold the value. Kinds of values are weighed in the same way. Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.llm.tables import materialize

# Each pattern, and a cheap test that must hold wherever it can match. Possessive
# quantifiers, and starts only behind another character or the match before, keep the
# search linear without changing what matches.
KINDS = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", r"@"),
    "ip": (r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"),
    "card": (r"[0-9](?:[ -]?[0-9])++", r"[0-9](?:[ -]?[0-9]){11}"),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]"),
}
# Keys and access tokens: 20 letters and digits or more, with letters between digits. Checksums
# look the same and are taken for secrets too.
SECRET = r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9]++[A-Za-z]++[0-9])[A-Za-z0-9]{20,}+"
PROTECTED = {**KINDS, "secret": (SECRET, r"[0-9][A-Za-z]++[0-9]")}
# All tests at once; most characters fail the look at the first one.
ANY_KIND = "(?=[@+0-9])(?:" + "|".join(test for _, test in PROTECTED.values()) + ")"
TERM = "term"
ORDER = (*PROTECTED, TERM)
# A term is disclosing from this share of the value's information on, if it was seen
# beside the value in at least so many different lines.
DISCLOSURE = 0.5
MIN_LINES = 3
# The same for a kind of value as a whole. Kinds are common, so they carry little information
# and a term must tell nearly all of it.
KIND_DISCLOSURE = 0.9
# Up to so many terms, some 50 MB, every task gets them all and counts no others.
MOST_SHARED = 1_000_000


def _pieces(text: Column, pattern: Column, kind: Column) -> Column:
    """Every match with the length of the gap before it."""
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.split(text, pattern, -1)
    pairs = F.transform(F.arrays_zip(gaps.alias("gap"), found.alias("found")), lambda x, i: F.struct(
        kind.alias("kind"), i.alias("k"), F.length(x["gap"]).alias("gap"), x["found"].alias("found")))
    return F.filter(pairs, lambda x: x["found"].isNotNull())      # the last gap has no match behind it


def _placed(rows: DataFrame) -> DataFrame:
    """Turn gaps into positions: start and end in code points, end exclusive."""
    before = Window.partitionBy("row", "kind").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("found")).over(before)
    return rows.withColumn("end", end).withColumn("start", F.col("end") - F.length("found"))


def _valid(kind: Column, found: Column) -> Column:
    """What a match must fulfil besides its pattern; failing ones are dropped for good."""
    digits = F.regexp_replace(found, r"[^0-9]", "")
    n = F.length(digits)
    # Luhn: from the right, every second digit counts double, less 9 if that exceeds 9.
    luhn = F.aggregate(F.sequence(F.lit(1), n), F.lit(0), lambda s, i: s + F.when(
        (n - i) % 2 == 0, F.substring(digits, i, F.lit(1)).cast("int")).otherwise(
        F.substring(digits, i, F.lit(1)).cast("int") * 2
        - F.when(F.substring(digits, i, F.lit(1)) >= "5", 9).otherwise(0)))
    part = r"0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return (F.when(kind == "ip", found.rlike(rf"^{part}\.{part}\.{part}\.{part}$"))
            .when(kind == "card", F.when(n.between(12, 19), luhn % 10 == 0).otherwise(False))
            .when(kind == "phone", n.between(9, 15)).otherwise(True))


def base_spans(docs: DataFrame) -> DataFrame:
    """Pattern matches of every text: row, doc_id, kind, start, end, found.

    Every input row has its own number ``row``; one without matches gives one row with a
    null kind. Only matches leave the scan, never texts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    none = F.array().cast("array<struct<kind:string,k:int,gap:int,found:string>>")
    found = F.concat(*(F.when(text.rlike(test), _pieces(text, F.lit(pattern), F.lit(kind))).otherwise(none)
                       for kind, (pattern, test) in PROTECTED.items()))
    rows = (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", found.alias("m"))
            .select("row", "doc_id", F.explode_outer("m").alias("m")))
    empty = rows.where(F.col("m").isNull()).select("row", "doc_id")
    placed = _placed(rows.where(F.col("m").isNotNull()).select("row", "doc_id", "m.*"))
    kept = placed.withColumn("kind", F.when(_valid(F.col("kind"), F.col("found")), F.col("kind")))
    columns = ("row", "doc_id", "kind", "start", "end", "found")
    return kept.select(*columns).unionByName(empty, allowMissingColumns=True)


def _terms(text: Column) -> Column:
    """The different words of two letters or more, lower-cased."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}{2,}"), F.lit(0)))


def _entity(kind: Column, found: Column) -> Column:
    """One name for all spellings of a value: numbers without their separators, addresses in lower case."""
    plain = F.when(kind.isin("card", "phone"), F.regexp_replace(found, r"[^0-9]", "")).otherwise(F.lower(found))
    return F.concat_ws(":", kind, plain)


def disclosing_terms(docs: DataFrame, disclosure: float = DISCLOSURE, min_lines: int = MIN_LINES,
                     kind_disclosure: float = KIND_DISCLOSURE) -> DataFrame:
    """Terms that give protected data away: about, term, share (of its information).

    ``about`` is one value, as ``kind:value``, or a kind as a whole: a term that hardly ever
    stands without an address beside it announces one, whosever it is. Only valid matches are
    protected. Probabilities are over distinct lines, so copies of a document count once.
    """
    def matches(kind: str) -> Column:
        return F.transform(F.regexp_extract_all("line", F.lit(PROTECTED[kind][0]), F.lit(0)),
                           lambda x: F.struct(F.lit(kind).alias("kind"), x.alias("found")))

    bare = F.col("line")
    for pattern, _ in PROTECTED.values():
        bare = F.regexp_replace(bare, pattern, " ")
    valid = F.filter(F.concat(*map(matches, PROTECTED)), lambda x: _valid(x["kind"], x["found"]))
    lines = (docs.where(F.col("text").rlike(ANY_KIND)).select(F.explode(F.split("text", "\n")).alias("line"))
             .where(F.col("line").rlike(ANY_KIND)).distinct().select(valid.alias("v"), _terms(bare).alias("terms")))
    lines = materialize(lines.where(F.size("v") > 0), "protected-lines")
    values = lines.select(F.explode(F.array_distinct(F.transform("v", lambda x: _entity(x["kind"], x["found"])))).alias("about"), "terms")
    kinds = lines.select(F.explode(F.array_distinct("v.kind")).alias("about"), "terms")
    # A value seen in fewer lines than asked for cannot qualify; dropping it first keeps
    # the pairs few.
    seen = values.unionByName(kinds).groupBy("about").agg(F.count("*").alias("n_about")).where(F.col("n_about") >= min_lines)
    pairs = (values.join(seen, "about", "left_semi").unionByName(kinds)
             .select("about", F.explode("terms").alias("term"))
             .groupBy("about", "term").agg(F.count("*").alias("n_both")).where(F.col("n_both") >= min_lines))
    pairs = materialize(pairs.join(seen, "about"), "pairs")
    if pairs.isEmpty():
        return pairs.select("about", "term", F.lit(0.0).alias("share"))
    # Frequencies of these terms over the distinct lines of the whole corpus. A line moves as its
    # different terms and a hash, which tells apart lines of the same terms. Every task drops copies
    # of a line and adds up its terms before anything moves, so that no common word meets in one
    # task. The empty term stands for all lines.
    line = F.col("line")
    every = (docs.select(F.explode(F.split("text", "\n")).alias("line")).where(line.rlike(r"\p{L}{2}"))
             .select(F.xxhash64(line).alias("hash"), F.array_join(_terms(line), " ").alias("terms")).distinct())
    wanted = pairs.select("term").union(docs.sparkSession.range(1).select(F.lit("").alias("term"))).distinct()
    found = every.select(F.explode(F.concat(F.array(F.lit("")), F.split("terms", " "))).alias("term"))
    if wanted.count() <= MOST_SHARED:
        found = found.join(F.broadcast(wanted), "term", "left_semi")
    counts = materialize(found.groupBy("term").agg(F.count("*").alias("n_term")).join(wanted, "term", "left_semi"), "term-counts")
    n_lines = F.lit(counts.where(F.col("term") == "").first()["n_term"])
    share = (F.log2(F.col("n_both") * n_lines / (F.col("n_about") * F.col("n_term")))
             / F.log2(n_lines / F.col("n_about")))
    least = F.when(F.col("about").isin(*PROTECTED), kind_disclosure).otherwise(disclosure)
    return pairs.join(counts, "term").select("about", "term", share.alias("share")).where(F.col("share") >= least)


def all_spans(docs: DataFrame, disclosure: float = DISCLOSURE, min_lines: int = MIN_LINES) -> DataFrame:
    """Pattern matches and disclosing terms of every text, as :func:`base_spans` gives them.

    A null text is empty. Documents are told apart by input row, so null and repeated ids
    are fine, but ``docs`` must be a table read from files, whose rows keep their order.
    """
    base = materialize(base_spans(docs), "spans")
    telling = materialize(disclosing_terms(docs, disclosure, min_lines), "terms")
    if telling.isEmpty():
        return base
    # Only terms that a text has are paired with what it protects, and only texts with such
    # terms move.
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").where(F.col("text").rlike(ANY_KIND))
    holds = (base.where(F.col("kind").isNotNull())
             .select("row", F.explode(F.array("kind", _entity(F.col("kind"), F.col("found")))).alias("about")).distinct())
    marks = materialize(texts.select("row", F.explode(_terms(F.col("text"))).alias("term")).join(telling, "term")
                        .join(holds, ["row", "about"], "left_semi")
                        .groupBy("row").agg(F.array_join(F.sort_array(F.collect_set("term")), "|").alias("any")), "marks")
    word = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), "any", F.lit(r")(?!\p{L})"))
    terms = _placed(texts.join(marks, "row")
                    .select("row", "doc_id", F.explode(_pieces(F.col("text"), word, F.lit(TERM))).alias("m"))
                    .select("row", "doc_id", "m.*"))
    return base.unionByName(terms.select(*base.columns))


def span_summary(spans: DataFrame) -> DataFrame:
    """One row per document: number of each kind and of all, the digest of addresses and numbers,
    and all spans as ``kind:start:end``, by start, then kind. ``row`` is the input row."""
    def listed(s: Column) -> Column:
        return F.array_join(F.transform(s, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    rank = F.array_position(F.array(*map(F.lit, ORDER)), F.col("kind"))
    spot = F.when(F.col("kind").isNotNull(), F.struct("start", rank.alias("rank"), "end", "kind"))
    grouped = spans.groupBy("row", "doc_id").agg(
        F.sort_array(F.collect_list(spot)).alias("s"),
        *(F.count_if(F.coalesce(F.col("kind") == k, F.lit(False))).alias(f"n_{k}") for k in ORDER))
    return grouped.select("row", "doc_id", *(f"n_{k}" for k in KINDS),
                          F.sha2(listed(F.filter("s", lambda x: x["kind"].isin(*KINDS))), 256).alias("base_sha256"),
                          listed(F.col("s")).alias("spans"), "n_secret", f"n_{TERM}",
                          sum(F.col(f"n_{k}") for k in ORDER).alias("n_spans"))


def sanitise(docs: DataFrame, spans: DataFrame, changed_only: bool = False) -> DataFrame:
    """Texts with every span generalised to its kind in brackets: row, text.

    Overlapping spans become one, named after the first, the longest of these. ``spans`` comes from ``docs``. With
    ``changed_only``, texts without spans are left out, and hardly any of them is moved.
    """
    cut = (spans.where(F.col("kind").isNotNull()).groupBy("row")
           .agg(F.sort_array(F.collect_list(F.struct("start", (-F.col("end")).alias("longest"), "end", "kind"))).alias("s")))
    start = F.lit(0).cast("long")
    done = F.aggregate("s", F.struct(start.alias("at"), F.array().cast("array<string>").alias("out")), lambda a, x: F.when(
        x["start"] < a["at"], F.struct(F.greatest(a["at"], x["end"]).alias("at"), a["out"].alias("out"))).otherwise(
        F.struct(x["end"].alias("at"), F.concat(a["out"], F.array(
            F.substring(F.col("text"), (a["at"] + 1).cast("int"), (x["start"] - a["at"]).cast("int")),
            F.concat(F.lit("["), x["kind"], F.lit("]")))).alias("out"))))
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "text")
    # Terms are only marked beside a match, so every text with a span passes the cheap tests.
    texts = texts.where(F.col("text").rlike(ANY_KIND)).join(cut, "row") if changed_only else texts.join(cut, "row", "left")
    rest = F.struct(done.alias("d")).getField("d")
    return texts.withColumn("d", F.when(F.col("s").isNotNull(), rest)).select("row", F.when(F.col("d").isNull(), F.col("text")).otherwise(
        F.concat(F.array_join("d.out", ""), F.substring(F.col("text"), (F.col("d.at") + 1).cast("int"), F.length("text")))).alias("text"))


def personal_data(docs: DataFrame) -> DataFrame:
    """The span summary of every document, and the digest of its sanitised text if that differs."""
    spans = materialize(all_spans(docs), "all-spans")
    clean = sanitise(docs, spans, changed_only=True).select("row", F.sha2("text", 256).alias("sanitised_sha256"))
    return span_summary(spans).join(clean, "row", "left").drop("row")

"""Personal data in texts: certain forms by rule, further candidates by boosted trees."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickvault.llm.frames import read_table, stored

#: A match begins where a run of its first characters begins, or where the last match ended.
_RUN = r"(?:(?<![{0}])|\G)"
#: Certain kinds, in the order in which kinds at one place are listed.  The patterns match what
#:   email [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+     ip    [0-9]+(\.[0-9]+){3}
#:   card  [0-9]([\x20-]?[0-9])+                                 phone \+[0-9][\x20().0-9-]+[0-9]
#: match, without repeated groups or second attempts in a run, so long runs cost no stack and no extra time.
CERTAIN = {
    "email": _RUN.format("A-Za-z0-9._%+-") + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++\.[A-Za-z0-9-][A-Za-z0-9.-]*?(?=\.?(?:[^A-Za-z0-9.-]|\z)|\.\.)",
    "ip": _RUN.format("0-9") + r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?=[\x20-]?[0-9])[0-9\x20-]*?(?=[\x20-]?(?:[^0-9\x20-]|\z)|[\x20-][\x20-])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Wider forms whose matches are only candidates: spelled-out addresses, numbers in groups, long numbers with letters.
WIDER = {
    "address": r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{1,64}\x20?[\[(]\x20?(?:at|AT)\x20?[\])]\x20?[A-Za-z0-9-]{1,64}(?:\x20?[\[(]\x20?(?:dot|DOT)\x20?[\])]\x20?|\.)[A-Za-z]{2,16}",
    "number": r"(?<![0-9A-Za-z+.-])\(?[0-9]{2,5}\)?[\x20./-][0-9]{2,5}(?:[\x20./-][0-9]{2,5}){0,4}(?![0-9A-Za-z])",
    "account": r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![0-9A-Za-z])",
}
KINDS = [*CERTAIN, *WIDER]
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
#: Words near personal data, and words near other numbers.
_CONTEXT = {"contact": r"(?i)\b(?:mail|e-mail|phone|tel|call|fax|mobile|contact|reach|write)\b",
            "payment": r"(?i)\b(?:card|visa|iban|account|pay|bank|credit)\b",
            "plain": r"(?i)\b(?:page|chapter|version|isbn|issn|section|figure|table|year)\b"}
FEATURES = ["length", "digits", "letters", "groups", "longest", "dots", "dashes", "spaces", "brackets", "plus", "at",
            "before_space", "after_space", *_CONTEXT]


def _matches(text: Column, kind: int, pattern: str) -> Column:
    """The matches of a pattern in order, each with the text between the match before and itself, and the character after."""
    between = F.split(text, pattern, -1)
    # Zipped, so that each array is made once a text and not once a match.
    both = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"), between.alias("before"),
                        F.slice(between, 2, (1 << 31) - 1).alias("after"))
    return F.transform(both, lambda m, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("nth"), m["value"].alias("value"), F.length(m["before"]).alias("gap"),
        F.substring(m["before"], -40, 40).alias("left"), F.substring(m["after"], 1, 1).alias("right")))


def _luhn(digits: Column) -> Column:
    """Whether the check digit fits: from the right, every second digit counts double, less 9 above 9."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def _account_fits(value: Column) -> Column:
    """Whether an account's check digits fit: with the first four signs last and letters as 10 to 35, the number is 1 modulo 97."""
    plain = F.regexp_replace(value, " ", "")
    signs = F.transform(F.filter(F.split(F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4)), ""), lambda c: c != ""), F.ascii)
    return F.aggregate(signs, F.lit(0), lambda a, c: F.when(c < 58, a * 10 + c - 48).otherwise(a * 100 + c - 55) % 97) == 1


def _said(value: Column, digits: Column, kind: Column) -> Column:
    """What a match says in whatever form: an address in lower case with its signs, or digits without leading zeros."""
    sign = r"\x20?[\[(]\x20?(?i:{0})\x20?[\])]\x20?"
    address = F.regexp_replace(F.regexp_replace(value, sign.format("at"), "@"), sign.format("dot"), ".")
    return F.when(kind.isin(KINDS.index("email"), KINDS.index("address")), F.lower(address)).when(
        kind.isin(*map(KINDS.index, ("card", "phone", "number"))), F.regexp_replace(digits, "^0+", ""))


def matches(text: Column) -> Column:
    """Every match of every pattern in a text."""
    return F.concat(*[_matches(text, k, p) for k, p in enumerate((CERTAIN | WIDER).values())])


def candidates(matched: DataFrame) -> DataFrame:
    """One row for each of the ``matches`` in ``matched`` (row, matches): row, kind, start, end, whether it is certain, and its features.

    ``said`` and ``fits`` (an account's check digits; null for other kinds) are evidence, not features.
    """
    found = matched.select("row", F.explode("matches").alias("m")).select("row", "m.*").where("value IS NOT NULL")
    order = Window.partitionBy("row", "kind").orderBy("nth")
    length = F.length("value")
    end = F.sum(F.col("gap") + length).over(order)
    digits = F.regexp_replace("value", "[^0-9]", "")
    n = F.length(digits)
    certain = F.element_at(F.array(
        F.lit(True), F.col("value").rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        n.between(12, 19) & _luhn(F.substring(digits, 1, 19)), n.between(9, 15), *[F.lit(False)] * len(WIDER)), F.col("kind") + 1)

    def count(signs: str) -> Column:
        return length - F.length(F.regexp_replace("value", signs, ""))

    parts = F.filter(F.split("value", "[^0-9A-Za-z]+"), lambda p: p != "")
    features = dict(zip(FEATURES, [
        length, n, count("[A-Za-z]"), F.size(parts), F.coalesce(F.array_max(F.transform(parts, F.length)), F.lit(0)), count(r"\."), count("-"), count(" "),
        count(r"[()\[\]]"), count(r"\+"), count("@"), F.col("left").rlike(r"(^|\s)$").cast("int"), F.col("right").rlike(r"^(\s|$)").cast("int"),
        *[F.col("left").rlike(p).cast("int") for p in _CONTEXT.values()]]))
    return found.withColumn("end", end).select(
        "row", "kind", (F.col("end") - length).alias("start"), "end", certain.alias("certain"), F.xxhash64("value", "left").alias("draw"),
        _said(F.col("value"), digits, F.col("kind")).alias("said"),
        F.when(F.col("kind") == KINDS.index("account"), _account_fits(F.col("value"))).alias("fits"),
        *[F.coalesce(v.cast("double"), F.lit(0.0)).alias(k) for k, v in features.items()])


def labelled(found: DataFrame) -> DataFrame:
    """The candidates known to be personal data or not, with ``personal``.

    Certain ones are.  So are wider ones that overlap a certain one, or say the same as a certain one anywhere (a phone number also
    without its country code).  Candidates of a certain kind that fail its test are not, unless they do either.  All others prove
    nothing and are left out, and so are accounts, which their check digits decide.
    """
    key, wider = ["row", "kind", "start"], F.col("kind") >= len(CERTAIN)
    # Spans in order, and in reverse: does a certain one before reach into this one, or one after begin in it?
    before = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, -1)
    touching = found.select(*key, "end", "certain").select(
        *key, "certain", (F.max(F.when(F.col("certain"), F.col("end"))).over(before) > F.col("start")).alias("left"),
        (F.min(F.when(F.col("certain"), F.col("start"))).over(after) < F.col("end")).alias("right")).where(
        ~F.col("certain") & (F.col("left") | F.col("right"))).select(*key, F.lit(True).alias("touches"))
    phone = F.col("kind") == KINDS.index("phone")
    forms = F.when(phone, F.array("said", *[F.regexp_replace(F.substring("said", n, 64), "^0+", "") for n in (2, 3, 4)])).otherwise(F.array("said"))
    sure = found.where("certain").select(F.explode(forms).alias("said")).where(F.length("said") >= 7).distinct()
    # Matches that say nothing get a key of their own, so that they don't meet in one task.
    said = F.coalesce("said", F.concat_ws(" ", F.lit("\0"), "row", "kind", "start"))
    known = found.where("fits IS NULL").join(touching, key, "left").withColumn("said", said).join(
        sure.withColumn("again", F.lit(True)), "said", "left")
    touches, again = (F.coalesce(c, F.lit(False)) for c in ("touches", "again"))
    personal = F.when(F.col("certain"), True).when(wider & (touches | again), True).when(~wider & ~touches & ~again, False)
    return known.withColumn("personal", personal).where("personal IS NOT NULL").select(*found.columns, "personal")


def likely(found: DataFrame, precision: float) -> DataFrame:
    """The uncertain candidates that boosted trees take for personal data.

    The trees learn from three quarters of all labelled candidates which ones are personal data, by form and context alone.  On
    the uncertain ones of the other quarter, each score of 20 steps gets the share of personal data at or above it; the
    lowest step that reaches ``precision`` is the threshold.  Candidates with equal features are one row, with their number as its weight.
    """
    learns = F.pmod("draw", F.lit(4)) > 0
    known = stored(labelled(found).groupBy(learns.alias("learns"), "certain", "personal", *FEATURES).agg(
        F.count("*").cast("double").alias("weight")), "labelled")
    right = F.coalesce(F.sum(F.when(F.col("personal"), F.col("weight"))), F.lit(0.0))
    kinds = known.where("learns").agg(right, F.coalesce(F.sum("weight"), F.lit(0.0)) - right).first()
    none = found.where(F.lit(False)).select("row", "kind", "start", "end")
    if min(kinds) < 20:
        return none
    table = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = GBTClassifier(labelCol="label", weightCol="weight", maxIter=8, maxDepth=4, seed=5).fit(
        table.transform(known.where("learns").withColumn("label", F.col("personal").cast("double"))))
    step = F.floor(vector_to_array("probability")[1] * 20)
    checked = model.transform(table.transform(known.where("NOT learns AND NOT certain"))).groupBy(step.alias("step")).agg(
        right.alias("right"), F.sum("weight").alias("n"))
    above = Window.orderBy(F.desc("step"))
    threshold = checked.select("step", (F.sum("right").over(above) / F.sum("n").over(above)).alias("share")).where(
        F.col("share") >= precision).agg(F.min("step")).first()[0]
    if threshold is None:
        return none
    return model.transform(table.transform(found.where(~F.col("certain") & F.col("fits").isNull()))).where(step >= threshold).select("row", "kind", "start", "end")


def find_personal_data(docs: DataFrame, precision: float = 0.95, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where every text holds personal data: ``id_col``, counts of the certain kinds, base_sha256 and spans.

    ``spans`` lists kind:start:end in code points, end exclusive, by start; base_sha256 is over the certain ones alone.
    Generators of high recall propose overlapping spans; those of a certain form stay, accounts stay if their
    check digits fit, and boosted trees choose among the rest.  Chosen spans that overlap a certain one are left out.  Null and empty texts have no spans.  Each row gives
    one row, repeated rows too; other columns are ignored.
    """
    # A row's number depends on how the files are split, so it is stored with what the row holds.
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), matches(F.col(text_col)).alias("matches")), "matches")
    found = stored(candidates(rows), "candidates")
    certain = found.where("certain").select("row", "kind", "start", "end", F.lit(True).alias("sure"))
    more = likely(found, precision).union(found.where("fits").select("row", "kind", "start", "end")).withColumn("sure", F.lit(False))
    spans = certain.union(more).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "sure"))).alias("s"))
    sure = F.filter("s", lambda s: s["sure"])
    clear = F.filter("s", lambda s: s["sure"] | ~F.exists(sure, lambda t: (t["start"] < s["end"]) & (s["start"] < t["end"])))
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        return F.coalesce(F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"], s["end"])), ","), F.lit(""))

    def number(kind: int) -> Column:
        return F.coalesce(F.size(F.filter(sure, lambda s: s["kind"] == kind)), F.lit(0)).cast("long")

    return rows.select("row", "id").join(spans, "row", "left").select(
        F.col("id").alias(id_col), *[F.when(F.col("s").isNull(), 0).otherwise(number(k)).cast("long").alias(f"n_{name}") for k, name in enumerate(CERTAIN)],
        F.sha2(listed(sure), 256).alias("base_sha256"), listed(clear).alias("spans"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every row of ``documents``."""
    return find_personal_data(read_table(spark, root, "documents"))

"""Secrets in texts: three exact patterns, and tokens that pass for random.

Everything is DataFrame expressions.  Long tokens of letters and digits that no
pattern claims go through a battery of randomness tests for the alphabet their
characters suggest (hexadecimal, base 32 or base 64):

* chi-squared: are the alphabet's characters used evenly;
* runs: do values above and below the alphabet's middle alternate as they should;
* serial correlation: is a value independent of the one before, and of the second
  before.

The four squared deviations add up to one value per token, which a random token
exceeds with known probability.  A false-discovery procedure (Benjamini-Hochberg)
per alphabet and class of length declares tokens structured by those
probabilities; the rest are reported.  Longer tokens are thus judged among
their like, where the tests tell more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.llm.storage import stored

#: kind, pattern, and for patterns with a group the least length of that group.
#: Listed in order of precedence at equal starts.
PATTERNS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0),
    ("hex", r"[0-9a-f]{16,}", 0),
)
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
FALSE_DISCOVERY_RATE = 0.05
_BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
_PIECES = "array<struct<no:int,gap:int,size:int,hit:string>>"


def _pieces(text: str, pattern: str) -> Column:
    """The leftmost non-overlapping matches with the length of the text between
    each and the one before.  Splitting at the same pattern gives what lies
    between; lengths count code points."""
    found = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1))
    between = F.split(text, pattern, -1)
    pieces = F.transform(
        F.arrays_zip(F.slice(between, 1, F.size(found)).alias("gap"), found.alias("hit")),
        lambda x, no: F.struct(no.cast("int").alias("no"), F.length(x["gap"]).alias("gap"), F.length(x["hit"]).alias("size"), x["hit"].alias("hit")),
    )
    return F.when(F.col(text).rlike(pattern), pieces.cast(_PIECES))


def _deviation() -> Column:
    """Sum of the squared deviations of a token's values (``codes``, of an
    alphabet of ``letters``) from those of a random token, with 4 degrees of
    freedom."""
    n, k = F.size("codes").cast("double"), F.col("letters").cast("double")
    total = lambda values, of: F.aggregate(values, F.lit(0.0), lambda sum_, x: sum_ + of(x))
    squares = total(F.array_distinct("codes"), lambda c: F.pow(F.size(F.filter("codes", lambda x: x == c)).cast("double"), F.lit(2.0)))
    uneven = F.greatest(F.lit(0.0), (k * squares / n - n - (k - 1)) / F.sqrt(2 * (k - 1)))
    high = F.transform("codes", lambda x: x * 2 >= F.col("letters"))
    above = F.size(F.filter(high, lambda x: x)).cast("double")
    below = n - above
    after = lambda values, lag: F.zip_with(F.slice(values, 1, F.size(values) - lag), F.slice(values, lag + 1, F.size(values) - lag), lambda x, y: F.struct(x.alias("x"), y.alias("y")))
    runs = 1 + total(after(high, 1), lambda p: (p["x"] != p["y"]).cast("double"))
    twice = 2 * above * below
    turns = F.when((above > 1) & (below > 1), (runs - twice / n - 1) / F.sqrt(twice * (twice - n) / (n * n * (n - 1)))).otherwise(F.sqrt(n))
    mean = total("codes", lambda x: x.cast("double")) / n
    spread = total("codes", lambda x: F.pow(x - mean, F.lit(2.0)))
    serial = lambda lag: F.when(spread > 0, total(after(F.col("codes"), lag), lambda p: (p["x"] - mean) * (p["y"] - mean)) / spread * F.sqrt(n)).otherwise(F.sqrt(n))
    return sum((F.pow(z, F.lit(2.0)) for z in (turns, serial(1), serial(2))), F.pow(uneven, F.lit(2.0)))


def random_tokens(tokens: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """The rows of ``tokens(hit, ...)`` whose text passes for random.

    ``rate`` bounds the share of random tokens among those that are declared
    structured.  Null and empty tokens are not random.
    """
    hex_ = F.col("hit").rlike("^([0-9a-f]+|[0-9A-F]+)$")
    base32 = F.col("hit").rlike("^[A-Z2-7]+$")
    alphabet = F.when(hex_, F.lit("0123456789abcdef")).when(base32, F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")).otherwise(F.lit(_BASE64))
    plain = F.when(hex_, F.lower("hit")).otherwise(F.translate("hit", "-_", "+/"))
    coded = tokens.where("length(hit) > 0").withColumn("alphabet", alphabet).withColumn("letters", F.length("alphabet"))
    coded = coded.withColumn("codes", F.transform(F.split(plain, ""), lambda c: F.instr(F.col("alphabet"), c) - 1)).withColumn("deviation", _deviation())
    half = F.col("deviation") / 2
    # -10 log10 of exp(-d/2) (1 + d/2), the chance of a random token to deviate as much.
    rare = F.floor((half - F.log(1 + half)) * (10 / 2.302585092994046)).cast("int")
    judged = stored(coded.select(*tokens.columns, "letters", F.floor(F.log2(F.size("codes"))).cast("int").alias("scale"), F.least(rare, F.lit(1000)).alias("rare")), "judged-tokens")
    like = Window.partitionBy("letters", "scale")
    counts = judged.groupBy("letters", "scale", "rare").count()
    ranked = counts.select("letters", "scale", "rare", (F.sum("count").over(like.orderBy(F.desc("rare"))) / F.sum("count").over(like)).alias("share"))
    limits = ranked.where(F.pow(F.lit(10.0), -F.col("rare") / 10) <= F.col("share") * rate).groupBy("letters", "scale").agg(F.min("rare").alias("structured_from"))
    passed = judged.join(stored(limits, "token-limits"), ["letters", "scale"], "left").where("structured_from is null or rare < structured_from")
    return passed.select(*tokens.columns)


def secret_spans(docs: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """Secrets in every row of ``docs(doc_id, text)``.

    Returns ``doc_id`` and ``found``, an array of ``start, end`` (code points, end
    exclusive), ``rank`` (position in ``PATTERNS``; one more for random tokens) and
    ``kind``, in order of start and rank.  Matches of different patterns may
    overlap; a random token is reported only where no pattern matches.

    Null and empty texts give an empty array.  Repeated rows and null doc_ids are
    each answered like any other row.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    patterns = [*((kind, pattern) for kind, pattern, _ in PATTERNS), ("random", TOKEN)]
    pieces = rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", *(_pieces("text", pattern).alias(kind) for kind, pattern in patterns))
    pieces = stored(pieces, "secret-pieces")

    each = [pieces.select("row", F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), F.inline(kind)) for rank, (kind, _) in enumerate(patterns)]
    spans = each[0]
    for more in each[1:]:
        spans = spans.unionByName(more)
    spans = spans.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("row", "rank").orderBy("no"))).withColumn("start", F.col("end") - F.col("size"))
    long_enough = F.lit(True)
    for kind, pattern, least in PATTERNS:
        if least:
            long_enough &= (F.col("kind") != kind) | (F.length(F.regexp_extract("hit", pattern, 1)) >= least)
    spans = spans.where(long_enough)

    claimed = F.col("rank") < len(PATTERNS)
    order = Window.partitionBy("row").orderBy("start", "rank")
    before = F.max(F.when(claimed, F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(F.when(claimed, F.col("start"))).over(order.rowsBetween(1, Window.unboundedFollowing))
    spans = stored(spans.withColumn("free", (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.coalesce(after, F.col("end")) >= F.col("end"))).where(claimed | F.col("free")), "secret-spans")
    kept = spans.where(claimed).drop("free").unionByName(random_tokens(spans.where(~claimed).drop("free"), rate))
    found = kept.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(F.col("start").cast("long").alias("start"), "rank", F.col("end").cast("long").alias("end"), "kind"))).alias("found"))
    return pieces.select("row", "doc_id").join(found, "row", "left").select("doc_id", F.coalesce("found", F.array().cast("array<struct<start:bigint,rank:int,end:bigint,kind:string>>")).alias("found"))

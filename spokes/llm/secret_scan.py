"""Finds credentials in texts: known forms by pattern, unknown ones by how random they look.

Assignments to password-like names, access key ids and long hexadecimal strings are found by
pattern. Every other long run of letters and digits is put through a battery of tests for the
encoding its characters suggest (hexadecimal, base 32, base 36 or base 64): a chi-squared test
that its characters are spread evenly over the alphabet, a test of its runs of character kinds,
and one of the serial correlation of neighbouring characters. Where letters have one case only,
which leaves fewer kinds, the share of frequent letters counts too. Written words fail them. The
combined test gives each run a p-value under "this is writing"; those of one text are then judged
together by a Benjamini-Hochberg rule that weighs longer runs more, as they carry more evidence.

Everything is a Column expression over one scan, without shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.llm.columns import let

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_CHARACTERS = 6
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Runs that the randomness tests look at.
RUN = r"[A-Za-z0-9+/_-]{20,}"
FALSE_DISCOVERIES = 0.001
#: Encodings by the first pattern that fits: size of the alphabet, how often neighbouring
#: characters of writing in it differ in kind (small, capital, digit), and the chance that two
#: characters of such writing are equal.
ENCODINGS = (
    (r"^[0-9a-fA-F]+$", 16, 0.16, 0.18),
    (r"^([A-Z2-7]+|[a-z2-7]+)$", 32, 0.08, 0.067),
    (r"^([A-Z0-9]+|[a-z0-9]+)$", 36, 0.1, 0.067),
    (r"", 64, 0.15, 0.065),
)
#: Letters that are frequent in European languages, and their share of the letters of writing.
FREQUENT, WRITTEN_FREQUENT = "aeinorstAEINORST", 0.63
REDACTED = "[secret]"

_SPAN = "array<struct<start:int,kind:int,end:int,value:string>>"


def _places(text: Column, pattern: str, kind: int, value_group: int = 0) -> Column:
    """Leftmost non-overlapping matches as start, kind, end (in characters) and a group's text."""
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group))
    whole = value if value_group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    steps = F.arrays_zip(gaps.alias("gap"), whole.alias("hit"), value.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("found"))

    def add(state: Column, step: Column) -> Column:
        begin = state["at"] + F.length(step["gap"])
        end = begin + F.coalesce(F.length(step["hit"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), step["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    return F.filter(F.aggregate(steps, start, add, lambda s: s["found"]), lambda s: s["value"].isNotNull())


def _above(z: Column) -> Column:
    """Chance that a standard normal value exceeds z (logistic approximation, error under 0.0002)."""
    return 1 / (1 + F.exp(F.least(F.lit(700.0), 1.5976 * z + 0.070566 * z * z * z)))


def _serial(codes: Column) -> Column:
    """Correlation of neighbouring numbers, scaled to a standard normal for random ones."""
    total = lambda x: F.aggregate(x, F.lit(0.0), lambda a, c: a + F.coalesce(c, F.lit(0.0)))
    centred = let(total(codes) / F.size(codes), lambda mean: F.transform(codes, lambda c: c - mean))
    return let(
        centred,
        lambda c: total(F.zip_with(c, F.slice(c, 2, F.size(c)), lambda a, b: a * b))
        / F.greatest(total(F.transform(c, lambda a: a * a)), F.lit(1.0))
        * F.sqrt(F.size(c).cast("double")),
    )


def _encoding(run: Column) -> Column:
    """The encoding that a run's characters suggest, with the rates of writing in it."""
    found = F.lit(None)
    for pattern, *rates in reversed(ENCODINGS):
        names = ("size", "changes", "repeats")
        rate = F.struct(*[F.lit(float(x)).alias(name) for x, name in zip(rates, names)])
        found = F.when(run.rlike(pattern), rate).otherwise(found) if pattern else rate
    return found


def _evidence(run: Column) -> Column:
    """``p`` that writing looks as random as the run, or 1 if it fails as a random string."""
    n = F.length(run).cast("double")
    count = lambda c: (F.length(run) - F.length(F.replace(run, c))).cast("double")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(run, "[a-z]+", "a"), "[A-Z]+", "b"), "[0-9]+", "c")
    letters = F.length(F.translate(run, "0123456789", "")).cast("double")
    rare = F.length(F.translate(run, "0123456789" + FREQUENT, ""))
    unusual = (rare - letters * (1 - WRITTEN_FREQUENT)) / F.sqrt(letters * WRITTEN_FREQUENT * (1 - WRITTEN_FREQUENT))

    def judge(characters: Column) -> Column:
        squares = F.aggregate(F.array_distinct(characters), F.lit(0.0), lambda a, c: a + count(c) * count(c))
        serial = let(F.transform(characters, lambda c: F.ascii(c).cast("double")), _serial)
        return let(F.struct(squares.alias("squares"), serial.alias("serial"), _encoding(run).alias("written")), weigh)

    def weigh(found: Column) -> Column:
        size, often, equal = (found["written"][name] for name in ("size", "changes", "repeats"))
        mixed = (F.length(kinds) - 1 - (n - 1) * often) / F.sqrt((n - 1) * often * (1 - often))
        uneven = (size * found["squares"] / n - n - (size - 1)) / F.sqrt(2 * (size - 1))
        repeats = (found["squares"] - n) / (n * (n - 1))
        varied = (equal - repeats) * F.sqrt(n * (n - 1) / 2 / equal)
        even = (uneven < 4) & (F.abs(found["serial"]) < 4)
        one_case = size.isin(32.0, 36.0)
        z = F.when(one_case, (varied + mixed + unusual) / F.sqrt(F.lit(3.0))).otherwise((varied + mixed) / F.sqrt(F.lit(2.0)))
        return F.when(even, _above(z)).otherwise(1.0)

    return F.when(run.rlike("[0-9]") & run.rlike("[A-Za-z]"), let(F.split(run, "(?!^)"), judge)).otherwise(1.0)


def _random_runs(text: Column) -> Column:
    """Runs of the text that pass the battery, false discoveries held down within the text."""
    runs = F.filter(_places(text, RUN, 3), lambda s: s["value"].rlike("[0-9]"))
    scored = F.transform(runs, lambda s: F.struct(_evidence(s["value"]).alias("p"), s.alias("span")))
    weight = lambda s: (s["span"]["end"] - s["span"]["start"]) / F.lit(32.0)
    weighed = F.array_sort(F.transform(scored, lambda s: F.struct((s["p"] / weight(s)).alias("p"), s["span"].alias("span"))))

    def discover(ranked: Column) -> Column:
        fair = F.transform(ranked, lambda s, i: F.when(s["p"] <= (i + 1) * FALSE_DISCOVERIES / F.size(ranked), s["p"]))
        limit = F.coalesce(F.array_max(fair), F.lit(-1.0))
        return let(limit, lambda most: F.transform(F.filter(ranked, lambda s: s["p"] <= most), lambda s: s["span"]))

    return let(weighed, discover)


def _secret_spans(text: Column) -> tuple[Column, Column]:
    """Secrets of a known form, and runs that look random."""
    none = F.array().cast(_SPAN)
    assigned = F.filter(_places(text, ASSIGN, 0, 2), lambda s: F.length(s["value"]) >= ASSIGNED_CHARACTERS)
    known = F.concat(
        F.when(text.rlike(ASSIGN), assigned).otherwise(none),
        F.when(text.contains("AKIA"), _places(text, ACCESS, 1)).otherwise(none),
        F.when(text.rlike(HEX), _places(text, HEX, 2)).otherwise(none),
    )
    new = F.when(text.rlike(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])" + RUN), _random_runs(text)).otherwise(none)
    return known, new


def find_secrets(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (with ``text``) plus ``secrets``: every secret of the text as
    ``start, kind, end, value`` by start and then kind. ``kind`` is a place in KINDS; positions
    are in characters, from 0, end excluded. Null and empty texts have none. Other columns
    pass through; one named ``secrets`` is replaced."""
    known, new = _secret_spans(F.coalesce(F.col("text").cast("string"), F.lit("")))
    found = docs.withColumn("secrets", F.struct(known.alias("known"), new.alias("new")))
    apart = lambda s: ~F.exists(F.col("secrets.known"), lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    return found.withColumn("secrets", F.array_sort(F.concat("secrets.known", F.filter("secrets.new", apart))))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a fixed mark; other texts stay as they
    are, nulls included, and so do all other columns."""
    # A column of the documents that is called like the spans waits under a name that none has.
    spare = "_" * (max(map(len, docs.columns)) + 1)
    own = {c: spare for c in docs.columns if c.lower() == "secrets"}
    docs = docs.withColumnsRenamed(own)
    found = find_secrets(docs.withColumn("text", F.col("text").cast("string")))
    text = F.col("text")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(state: Column, span: Column) -> Column:
        before = F.concat(F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit(REDACTED))
        parts = F.when(span["start"] >= state["at"], F.concat(state["parts"], F.array(before))).otherwise(state["parts"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), parts.alias("parts"))

    finish = lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text)))
    redacted = F.when(F.size("secrets") > 0, F.aggregate("secrets", start, add, finish)).otherwise(text)
    return found.withColumn("text", redacted).drop("secrets").withColumnsRenamed({spare: name for name in own})

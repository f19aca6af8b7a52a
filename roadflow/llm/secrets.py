"""Finds secrets in texts with DataFrame functions only.

Fixed patterns find assignments of credentials, cloud access keys and hexadecimal runs.
Other secrets are found by looking random: each long run of encoding characters is
tested against its alphabet (hexadecimal, base 32 or base 64).

- Chi-squared: are all symbols equally frequent?
- Runs: do high and low symbols alternate as often as by chance?
- Serial correlation: does a symbol tell nothing about the next?

A run that passes all three may still be ordinary text that passed by chance, likelier
so if it is short. So it is also weighed how much likelier the run is as random symbols
than as ordinary text, where letters have their usual frequencies and capitals, small
letters, digits and signs stand in stretches. Ordinary text reaches a ratio of x with a
chance of 1 / x at most, which is the p-value, and a false-discovery bound over all runs
of the corpus sets the cut-off.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.session import ensure_checkpoint_dir

# Kind: pattern, group whose length counts, its least length.
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
RANDOM = ("[A-Za-z0-9+/_-]{20,}", 0, 20)
DIGITS = "0123456789"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ALPHABETS = {"hex": DIGITS + "abcdef", "base32": UPPER + "234567", "base64": UPPER + UPPER.lower() + DIGITS + "+/"}
# Ordinary text: letters by frequency in per cent, as in European languages.
LETTERS = dict(zip("abcdefghijklmnopqrstuvwxyz", (8, 1.5, 3, 4, 13, 2, 2, 4, 7, .3, .8, 4, 2.5, 7, 7.5, 2, .3, 6, 6.5, 8, 3, 1,
                                                  1.5, .3, 1.5, .3), strict=True))
RARE = 0.2   # share of letters that follow no frequency, as in names and abbreviations
# Chance of a digit, capital, small letter or sign after one of each, in this order.
NEXT = ((0.8, 0.05, 0.05, 0.1), (0.05, 0.45, 0.45, 0.05), (0.03, 0.09, 0.8, 0.08), (0.2, 0.2, 0.5, 0.1))
PASSES = 3.3           # standard deviations within which a test passes
FALSE_DISCOVERIES = 0.01

SPAN = "struct<start:bigint,end:bigint,kind:string,p:double>"
SPANS = f"array<{SPAN}>"
BLOCK = 256  # items, or characters, that are handled together


def _running(items: Column, kind: str, step) -> Column:
    """Array of what step gives for items. step takes a position and an item, and returns
    the position for the next item and an array of kind. Results are gathered in blocks, so
    that the time grows in proportion to the items and not to their square."""
    def begin(at: Column, of: str) -> Column:
        return F.struct(at.alias("at"), F.array().cast(f"array<{of}>").alias("out"))

    def block(state: Column, items: Column, n: Column) -> Column:
        done = F.aggregate(F.slice(items, n * BLOCK + 1, F.lit(BLOCK)), begin(state["at"], kind), add)
        return _let(done, lambda r: F.struct(r["at"].alias("at"), F.concat(state["out"], F.array(r["out"])).alias("out")))

    def add(state: Column, item: Column) -> Column:
        at, out = step(state["at"], item)
        return F.struct(at.alias("at"), F.concat(state["out"], out).alias("out"))

    return _let(items, lambda items: F.flatten(F.aggregate(
        F.sequence(F.lit(0), F.floor(F.size(items) / BLOCK).cast("int")), begin(F.lit(0).cast("long"), f"array<{kind}>"),
        lambda state, n: block(state, items, n), lambda state: state["out"])))


def _spans(text: str, kind: str, pattern: str, group: int, least: int) -> Column:
    """Leftmost non-overlapping matches in code points. Text between matches and the
    matches themselves give the positions."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"))

    def step(at: Column, part: Column) -> tuple[Column, Column]:
        start = at + F.length(part["gap"])
        end = start + F.length(part["match"])
        value = F.regexp_extract(part["match"], pattern, group) if group else part["match"]
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"),
                        (evenness(part["match"]) if kind == "random" else F.lit(0.0)).alias("p"))
        return end, F.when(F.length(value) >= least, F.array(span)).otherwise(F.array().cast(SPANS))

    return F.when(F.regexp_like(text, F.lit(pattern)), _running(parts, SPAN, step)).otherwise(F.array().cast(SPANS))


def evenness(run: Column) -> Column:
    """Greatest chance that ordinary text looks as random, or 1 if a test fails."""
    def of(name: str) -> Column:
        alphabet = ALPHABETS[name]
        plain = F.translate(F.lower(run) if name == "hex" else run, "-_", "+/")
        values = F.transform(F.split(plain, ""), lambda c: F.instr(F.lit(alphabet), c).cast("double"))
        return _let(values, lambda v: _battery(v, alphabet))

    return (F.when(run.rlike("^([0-9a-f]+|[0-9A-F]+)$"), of("hex"))
            .when(run.rlike("^[A-Z2-7]+$"), of("base32")).otherwise(of("base64")))


def _let(value: Column, use) -> Column:
    """Computes value once for several uses."""
    return F.transform(F.array(value), use)[0]


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def _class(symbol: str) -> int:
    return 0 if symbol.isdigit() else 1 if symbol.isupper() else 2 if symbol.islower() else 3


def _surprise(alphabet: str) -> list[float]:
    """For each symbol, the logarithm of its chance in random runs over that in ordinary text
    of its class."""
    classes = [_class(symbol) for symbol in alphabet]
    total = sum(LETTERS.values())
    usual = [(1 - RARE) * LETTERS[symbol.lower()] / total + RARE / 26 if symbol.isalpha() else 1 / classes.count(n)
             for symbol, n in zip(alphabet, classes, strict=True)]
    return [-log(len(alphabet) * share) for share in usual]


def _battery(v: Column, alphabet: str) -> Column:
    k, n = len(alphabet), F.size(v).cast("double")
    counts = F.transform(F.array_distinct(v), lambda s: F.size(F.filter(v, lambda x: x == s)).cast("double"))
    chi = _sum(F.transform(counts, lambda c: c * c)) * k / n - n
    uneven = (chi - (k - 1)) / (2 * (k - 1)) ** 0.5
    pairs = F.arrays_zip(F.slice(v, 1, F.size(v) - 1).alias("x"), F.slice(v, 2, F.size(v) - 1).alias("y"))
    surprise, classes = F.lit(_surprise(alphabet)), F.lit([_class(symbol) for symbol in alphabet])
    steps = F.lit([-log(chance) for row in NEXT for chance in row])
    ratio = (_sum(F.transform(v, lambda x: surprise[x.cast("int") - 1])) + log(len(NEXT)) + _sum(F.transform(
        pairs, lambda q: steps[4 * classes[q["x"].cast("int") - 1] + classes[q["y"].cast("int") - 1]])))
    p = F.exp(-F.greatest(ratio, F.lit(0.0)))
    high = _sum(F.transform(v, lambda x: (x > k / 2).cast("double")))
    runs = 1 + _sum(F.transform(pairs, lambda q: ((q["x"] > k / 2) != (q["y"] > k / 2)).cast("double")))
    usual = 2 * high * (n - high) / n + 1
    spread = F.sqrt(F.greatest((usual - 1) * (usual - 2) / (n - 1), F.lit(0.01)))
    mean = _sum(v) / n
    scatter = F.greatest(_sum(F.transform(v, lambda x: (x - mean) * (x - mean))), F.lit(0.01))
    serial = _sum(F.transform(pairs, lambda q: (q["x"] - mean) * (q["y"] - mean))) / scatter * F.sqrt(n)
    passed = (uneven < PASSES) & (F.abs(runs - usual) < PASSES * spread) & (F.abs(serial) < PASSES)
    return F.when(passed, p).otherwise(1.0)


def cut_off(runs: DataFrame, rate: float = FALSE_DISCOVERIES) -> float:
    """Greatest p-value at which at most this share of the runs below it is expected to be
    ordinary text. runs has p. P-values are counted in steps of a tenth of their order of
    magnitude, so the table that reaches the driver has at most 301 rows."""
    step = F.greatest(F.ceil(F.log10("p") * 10), F.lit(-300))
    counts = dict(runs.groupBy(step.alias("step")).count().where("step IS NOT NULL").collect())
    total, below, best = sum(counts.values()), 0, 0.0
    for step in sorted(counts):
        below += counts[step]
        if 10 ** (step / 10) * total <= rate * below:
            best = 10 ** (step / 10)
    return best


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash and spans (start, end, kind, p) of all secrets in each row's text.

    Positions count code points from 0, end exclusive, by start and then by kind in the
    order of PATTERNS, random last. Spans of several kinds may overlap. p is 0 for fixed
    patterns. A null or empty text has no spans; repeated rows give repeated results."""
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = F.concat(*(_spans("text", kind, *rule) for kind, rule in {**PATTERNS, "random": RANDOM}.items()))
    scanned = texts.select("doc_id", F.xxhash64("text").alias("text_hash"), found.alias("spans")).checkpoint()
    tests = scanned.select(F.explode("spans").alias("span")).where("span.kind = 'random'").select("span.p")
    limit = cut_off(tests)
    kinds = F.array(*map(F.lit, [*PATTERNS, "random"]))
    kept = F.transform(F.filter("spans", lambda s: s["p"] <= limit),
                       lambda s: F.struct(s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("n"),
                                          s["end"].alias("end"), s["kind"].alias("kind"), s["p"].alias("p")))
    return scanned.select("doc_id", "text_hash", F.transform(F.array_sort(kept), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["p"].alias("p"))).alias("spans"))


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """docs with a mark in place of each secret, and of overlapping ones together. Texts
    without secrets stay as they are."""
    found = (find_secrets(docs).where("size(spans) > 0").dropDuplicates(["doc_id", "text_hash"])
             .select(*(F.col(name).alias(f"found_{name}") for name in ("doc_id", "text_hash", "spans"))))
    whole = docs["text"]
    end = F.length(whole).cast("long")
    spans = F.concat(F.transform("found_spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))),
                     F.array(F.struct(end.alias("start"), end.alias("end"))))

    def without(blocks: Column) -> Column:
        """Texts between the spans, joined by the mark. Each is cut from the blocks it touches."""
        def step(at: Column, span: Column) -> tuple[Column, Column]:
            first, last = F.floor(at / BLOCK).cast("int"), F.floor(span["start"] / BLOCK).cast("int")
            near = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
            gap = F.substring(near, (at % BLOCK + 1).cast("int"), (span["start"] - at).cast("int"))
            kept = F.when(span["start"] >= at, F.array(gap)).otherwise(F.array().cast("array<string>"))
            return F.greatest(at, span["end"]), kept
        return F.array_join(_running(spans, "string", step), mark)

    clean = F.when(F.col("found_spans").isNotNull(), _let(
        F.regexp_extract_all(whole, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)), without))
    same = docs["doc_id"].eqNullSafe(found["found_doc_id"]) & (F.xxhash64(whole) == found["found_text_hash"])
    return docs.join(found, same, "left").select(
        [F.coalesce(clean, whole).alias("text") if name == "text" else docs[name] for name in docs.columns])


def listed(spans: str | Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts of each fixed pattern, a digest of their spans, and all spans as text."""
    fixed = F.filter("spans", lambda s: s["kind"] != "random")
    counts = [F.size(F.expr(f"filter(spans, s -> s.kind = '{kind}')")).cast("long").alias(f"n_{kind}")
              for kind in PATTERNS]
    return find_secrets(docs).select("doc_id", *counts, F.sha2(listed(fixed), 256).alias("base_sha256"),
                                     listed("spans").alias("spans"))

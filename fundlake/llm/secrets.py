"""Secret scan: known credential formats and high-entropy strings.

Everything is a column expression. Matches are located without a parser: the
pieces between matches and the matches themselves add up to the text, so
running sums of their lengths are the positions.

Beside the known formats, long strings of key-like characters are scanned with
a sliding window. Its Shannon entropy follows from character counts that are
updated by one character in and one out, and is held against a threshold for
the string's character class; strings on the allow-list are suppressed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The look-ahead only spares most positions the list of names.
ASSIGN = (
    r"""(?=[PpSsTtAa])((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
# Key-like strings.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}={0,2}"
KINDS = ("assign", "access", "hex", "entropy")

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
WINDOW = 20
# Least entropy in bits per character of a window, by character class; 99% of random windows of digits, hexadecimal digits or capitals reach it.
THRESHOLDS = ((r"^[0-9]+$", 2.5), (r"^[0-9a-fA-F]+$", 2.9), (r"^[A-Z0-9]+$", 3.3), (r"", 3.5))
# Words of two or more letters in camel case or between separators, without long runs of consonants.
WORDS = (
    r"^(?!.*(?:[b-df-hj-np-tv-xz]{6}|[B-DF-HJ-NP-TV-XZ]{7}))"
    r"[+/_=-]*+(?:(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+|[A-Za-z](?=[+/_=-]|$))[+/_=-]*+)++$"
)
# Strings that are no keys, or public ones: words without digits, UUIDs, documentation samples, counting sequences, URL paths.
ALLOWED = (
    WORDS,
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"(?i)example|placeholder|changeme",
    r"(?i)0123456789|abcdefghij",
    r"^/?(?:[a-z_-]+/)++[a-z0-9_-]*+$",
)


def located(between: Column, matches: Column) -> Column:
    """Spans (start, end, match) in code points, end exclusive, of ``matches`` and the pieces before them."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,match:string>>").alias("spans"))

    def step(state: Column, i: Column) -> Column:
        match = F.element_at(matches, i)
        begin = state["at"] + F.length(F.element_at(between, i))
        end = begin + F.length(match)
        span = F.struct(begin.alias("start"), end.alias("end"), match.alias("match"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    found = F.aggregate(F.sequence(F.lit(1), F.size(matches)), start, step, lambda s: s["spans"])
    return F.when(F.size(matches) > 0, found).otherwise(start["spans"])


def window_entropy(value: Column, enough: Column | float = float("inf")) -> Column:
    """Largest Shannon entropy, in bits per character, of any window of a string.

    Each step takes one character into the window and one out. With ``n``
    characters of counts ``c`` the entropy is ``log2(n) - sum(c * log2(c)) / n``,
    so only the changed counts' terms are replaced. Counts take five bits each,
    twelve to a number. Needs at least ``WINDOW`` characters. The scan rests
    once a window has ``enough`` entropy.
    """
    # A sum of terms below this means enough entropy, rounding aside.
    goal = (F.log2(F.lit(WINDOW)) - enough) * WINDOW - 1e-9

    def place(code: Column) -> Column:
        bit = (code % 12 * 5).cast("int")
        unit = F.when(code > 0, F.call_function("shiftleft", F.lit(1).cast("long"), bit)).otherwise(0)
        return F.struct(F.floor(code / 12).cast("int").alias("word"), bit.alias("bit"), unit.alias("unit"))

    def count_at(counts: Column, at: Column) -> Column:
        return F.call_function("shiftright", F.get(counts, at["word"]), at["bit"]).bitwiseAND(F.lit(31))

    def term(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))

    def step(state: Column, move: Column) -> Column:
        enter, leave = move["enter"], move["leave"]
        more, less = count_at(state["counts"], enter), count_at(state["counts"], leave)
        change = term(more + 1) - term(more) + F.when(leave["unit"] > 0, term(less - 1) - term(less)).otherwise(0.0)
        total = F.when(enter == leave, state["total"]).otherwise(state["total"] + change)
        size = F.least(state["size"] + 1, F.lit(WINDOW))

        def counted(c: Column, k: Column) -> Column:
            arrived = F.when(k == enter["word"], enter["unit"]).otherwise(0)
            return c + arrived - F.when(k == leave["word"], leave["unit"]).otherwise(0)

        moved = F.struct(
            F.transform(state["counts"], counted).alias("counts"),
            total.alias("total"),
            size.alias("size"),
            F.when(size == WINDOW, F.least(state["least"], total)).otherwise(state["least"]).alias("least"),
            state["goal"].alias("goal"),
        )
        return F.when(state["least"] <= state["goal"], state).otherwise(moved)

    def least(places: Column) -> Column:
        leaving = F.concat(F.array_repeat(place(F.lit(0)), WINDOW), F.slice(places, 1, F.size(places) - WINDOW))
        moves = F.zip_with(places, leaving, lambda a, b: F.struct(a.alias("enter"), b.alias("leave")))
        start = F.struct(
            F.array_repeat(F.lit(0).cast("long"), len(ALPHABET) // 12 + 1).alias("counts"),
            F.lit(0.0).alias("total"),
            F.lit(0).alias("size"),
            F.lit(float("inf")).alias("least"),
            goal.alias("goal"),
        )
        return F.aggregate(moves, start, step, lambda s: s["least"])

    # Bound to a variable, the characters are looked up once, not once per use.
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    return F.log2(F.lit(WINDOW)) - F.transform(F.array(F.transform(codes, place)), least)[0] / WINDOW


def is_random(value: Column) -> Column:
    """Whether a candidate's entropy passes its class's threshold and no allowed form fits."""
    threshold = F.lit(THRESHOLDS[-1][1])
    for pattern, least in reversed(THRESHOLDS[:-1]):
        threshold = F.when(value.rlike(pattern), F.lit(least)).otherwise(threshold)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    return ~allowed & (window_entropy(value, threshold) >= threshold)


def _tagged(spans: str, kind: int) -> Column:
    return F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"))
    )


def _listed(spans: Column, kinds: tuple[str, ...]) -> Column:
    """Spans as kind:start:end by start, then by the order of ``KINDS``."""
    wanted = F.filter(spans, lambda s: s["kind"] < len(kinds))
    names = F.array(*[F.lit(k) for k in kinds])
    text = F.transform(
        F.array_sort(wanted), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])
    )
    return F.array_join(text, ",")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find secrets in every whole text.

    Returns one row per input row: the id; the numbers of ``assign`` (a
    password, token or key assigned a value of six or more characters),
    ``access`` (access key ids) and ``hex`` (24 or more hexadecimal digits)
    matches; ``base_spans``, these three kinds as ``kind:start:end`` joined by
    commas; and ``spans``, which adds high-entropy strings. Positions count
    code points. Null and empty texts have no spans.
    """
    patterns = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "entropy": CANDIDATE}
    text = F.col("text")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.select("id", "text", *[F.regexp_extract_all(text, F.lit(p), 0).alias(k) for k, p in patterns.items()])
    # Only texts with matches are cut; the pieces are a column so that they are made once.
    pieces = [F.when(F.size(k) > 0, F.split(text, p, -1)).alias(f"{k}_between") for k, p in patterns.items()]
    rows = rows.select("id", *patterns, *pieces)
    rows = rows.select("id", *[located(F.col(f"{k}_between"), F.col(k)).alias(k) for k in patterns])
    long_enough = F.filter("assign", lambda s: F.length(F.regexp_extract(s["match"], ASSIGN, 2)) >= 6)
    rows = rows.withColumn("assign", long_enough)
    rows = rows.withColumn("entropy", F.filter("entropy", lambda s: is_random(s["match"])))
    tagged = F.concat(*[_tagged(k, n) for n, k in enumerate(KINDS)])
    rows = rows.withColumn("all", tagged)
    return rows.select(
        F.col("id").alias(id_col),
        *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS[:3]],
        _listed(F.col("all"), KINDS[:3]).alias("base_spans"),
        _listed(F.col("all"), KINDS).alias("spans"),
    )

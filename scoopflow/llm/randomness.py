"""SQL builders for randomness tests that distinguish generated keys from words and identifiers.

A token's encoding is the smallest known alphabet that contains all its symbols. The tests compare
the token with uniform draws from that alphabet, measuring symbol frequencies, transitions between
symbol classes, and serial correlation.

Passing these tests is weak evidence for a short token, so the null hypothesis is reversed, as in an
equivalence test. Natural language deviates from randomness by some minimum amount per symbol, and a
token's p-value is the probability that language of the same length deviates as little as it does.
"""

from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from scoopflow.functions.sql import full_match, let, literal

# The alphabets of common key encodings.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base58": "".join(sorted(set(digits + ascii_letters) - set("0OIl"))),
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "_-",
}
# Letter-only alphabets, which also match ordinary words.
LETTER_ENCODINGS = {
    "small": ascii_lowercase,
    "capital": ascii_uppercase,
    "mixed": ascii_letters,
}

SYMBOL_CLASSES = (digits, ascii_lowercase, ascii_uppercase, "+/_-")
# Classes for letter-only tokens: vowels, common consonants and rare consonants (in most languages).
LETTER_CLASSES = tuple(
    letters + letters.upper() for letters in ("aeiou", "cdhlmnrst", "bfgjkpqvwxyz")
)

# Minimum amount each symbol of natural language adds to the combined test statistic. A single word
# can look random, so for letter-only tokens the excess starts after WORD_LENGTH and grows faster.
LANGUAGE_EXCESS = 0.8
LETTER_EXCESS = 1.1
WORD_LENGTH = 18

_NAME_OR_NUMBER = "[A-Z][a-z]+|[0-9]+"


def infer_encoding(token: str) -> str:
    """Return SQL for the smallest matching encoding, or null for a capitalised word or a number.

    The struct holds ``name``, ``alphabet``, ``shares`` (the fraction of the alphabet in each symbol
    class), ``classes`` (one class digit per symbol of the token) and ``is_wordlike`` (true for
    letter-only encodings).
    """
    cases = [f"WHEN {full_match(token, _NAME_OR_NUMBER)} THEN NULL"]
    for name, alphabet in sorted(
        (ENCODINGS | LETTER_ENCODINGS).items(), key=lambda e: len(e[1])
    ):
        is_wordlike = name in LETTER_ENCODINGS
        classes = LETTER_CLASSES if is_wordlike else SYMBOL_CLASSES
        codes = "".join(
            str(n) for symbol in alphabet for n, c in enumerate(classes) if symbol in c
        )
        shares = ", ".join(
            f"{codes.count(str(n)) / len(codes)}D" for n in range(len(classes))
        )
        fields = f"""'{name}' AS name, {literal(alphabet)} AS alphabet, array({shares}) AS shares,
            translate({token}, {literal(alphabet)}, '{codes}') AS classes,
            {is_wordlike} AS is_wordlike"""
        cases.append(
            f"WHEN {full_match(token, f'[{alphabet}]+')} THEN struct({fields})"
        )
    return f"CASE {' '.join(cases)} END"


def uniformity_score(token: str, encoding: str) -> str:
    """Return SQL for the z-score of Pearson's chi-squared statistic over symbol frequencies."""
    n = f"length({token})"
    k = f"length({encoding}.alphabet)"
    count = f"{n} - length(replace({token}, x))"
    sum_squares = _array_sum(f"split({encoding}.alphabet, '')", f"pow({count}, 2)")
    return f"({sum_squares} * {k} / {n} - {n} - ({k} - 1)) / sqrt(2 * ({k} - 1) * (1 - 1 / {n}))"


def class_chi_squared(token: str, encoding: str) -> str:
    """Return SQL for the chi-squared statistic over symbol classes.

    There are few classes, so the expected counts are large enough even for short tokens.
    """
    observed = f"length({token}) - length(replace({encoding}.classes, STRING(code)))"
    expected = f"(share * length({token}))"
    term = f"IF(share > 0, pow({observed} - {expected}, 2) / {expected}, 0D)"
    return _array_sum(f"transform({encoding}.shares, (share, code) -> {term})", "x")


def runs_score(token: str, encoding: str) -> str:
    """Return SQL for the z-score of a runs test over symbol classes."""
    n = f"length({token})"
    n_runs = f"regexp_count({encoding}.classes, '0+|1+|2+|3+')"
    p_same_pair, p_same_triple = (
        _array_sum(f"{encoding}.shares", f"pow(x, {k})") for k in (2, 3)
    )
    variance = f"({n} - 1) * alike * (1 - alike) + 2 * ({n} - 2) * ({p_same_triple} - alike * alike)"
    score = f"({n_runs} - 1 - ({n} - 1) * (1 - alike)) / sqrt({variance})"
    return let("alike", p_same_pair, score)


def serial_score(token: str, encoding: str) -> str:
    """Return SQL for the z-score of the lag-1 autocorrelation of the symbols' alphabet indices."""
    k = f"length({encoding}.alphabet)"
    centred = f"transform(split({token}, ''), x -> instr({encoding}.alphabet, x) - ({k} + 1) / 2)"
    products = _array_sum("sequence(1, size(places) - 1)", "places[x - 1] * places[x]")
    return let(
        "places", centred, f"{products} * 12 / ({k} * {k} - 1) / sqrt(size(places) - 1)"
    )


def language_p_value(token: str, encoding: str) -> str:
    """Return SQL for the probability that language of the same length looks as random as the token.

    There is no limit on token length. The square root of the combined test statistic is roughly
    normal with unit variance. The normal CDF is computed with Page's logistic approximation.
    """
    scores = (
        test(token, encoding) for test in (uniformity_score, runs_score, serial_score)
    )
    sum_squares = " + ".join(f"pow({score}, 2)" for score in scores)
    statistic = f"{sum_squares} + {class_chi_squared(token, encoding)}"
    dof = f"2 + size(filter({encoding}.shares, share -> share > 0))"
    wordlike_excess = f"{LETTER_EXCESS}D * (length({token}) - {WORD_LENGTH})"
    excess = f"IF({encoding}.is_wordlike, {wordlike_excess}, {LANGUAGE_EXCESS}D * length({token}))"
    z_score = f"sqrt({statistic}) - sqrt(greatest({excess} + {dof} - 1, 0))"
    return let("z", z_score, "1 / (1 + exp(-1.5976D * z - 0.070566D * z * z * z))")


def discovery_cutoff(p_values: str, false_discovery_rate: float) -> str:
    """Return SQL for the largest significant p-value under Benjamini-Hochberg, or null if none."""
    significant = f"filter(ranked, (p, i) -> p <= {false_discovery_rate}D * (i + 1) / size(ranked))"
    return let("ranked", f"sort_array({p_values})", f"array_max({significant})")


def _array_sum(values: str, term: str) -> str:
    """Return SQL that sums ``term`` over each element ``x`` of an array."""
    return f"aggregate({values}, 0D, (total, x) -> total + {term})"

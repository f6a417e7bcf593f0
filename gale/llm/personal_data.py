"""Personal data in texts: fixed patterns, and a span classifier trained by weak supervision.

E-mail addresses, IP addresses, card and phone numbers are found by pattern and
always reported.  Other identifiers (account keys, tokens, passwords) have no
pattern of their own.  For these, every run of letters and digits that looks
like a key is a candidate, and so is every value with a digit that follows a word
like "password".  Three labelers vote on each candidate: one by its
shape, one by a gazetteer of words that introduce secrets, one by its
surroundings.  Expectation-maximisation estimates how reliable each labeler is
from how they agree, and the resulting probabilities train the classifier that
decides.  All texts are read and judged by column expressions; only counts of
vote and feature combinations, a few hundred at most, reach the driver.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gale.llm.common import read_columns, stored, text_or_empty, without

# Possessive repeats and the conditions in front keep each search linear in the text's length.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
OTHER = "other"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"

# Words that introduce secrets, and words that introduce harmless numbers.
SECRET_WORDS = ("account", "apikey", "iban", "key", "login", "passport", "passwd", "password", "passwort", "pin", "pwd",
                "secret", "ssn", "token", "user", "contraseña", "clave", "mot de passe")
HARMLESS_WORDS = ("article", "chapter", "commit", "figure", "id", "isbn", "issue", "model", "page", "part", "revision",
                  "section", "serial", "table", "version", "volume")
# Bank account numbers in groups of four; values with a digit after a word for secrets, inner signs included; long keys.
_KEY = (r"(?<![A-Za-z0-9])(?:[A-Z]{2}[0-9]{2}(?:\x20[0-9A-Z]{4}){2,7}(?:\x20[0-9A-Z]{1,3})?(?![A-Za-z0-9])"
        r"|(?<=[\s\"'=:])(?=[^\s\"',;<>]{0,64}[0-9])(?i:(?<=(?<!\p{L})(?:" + "|".join(SECRET_WORDS)
        + r")[\"']?\s?[=:]?\s?[\"']?))[^\s\"',;<>]*(?<![.:!?)])"
        r"|(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{8,}+)")
# Shapes of well-known keys: access keys, hexadecimal digests and tokens, bank account numbers.
KEY_SHAPES = r"^(?:AKIA[0-9A-Z]{16}|[0-9a-f]{16,}|[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30})$"
BEFORE = 24
_FEATURES = ("long", "digits_only", "hexadecimal", "upper_case", "assigned", "secret_word", "harmless_word")


def _spans(text: Column, pattern: str) -> Column:
    """All matches, as structs of start and end (code points), the match, and what stands before it."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    nothing = F.array().cast("array<struct<start:int,end:int,hit:string,before:string>>")
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("piece"), hits.alias("hit"))

    def add(found: Column, x: Column) -> Column:
        start = found["at"] + F.length(x["piece"])
        end = start + F.length(x["hit"])
        span = F.struct(start.alias("start"), end.alias("end"), x["hit"].alias("hit"), F.right(x["piece"], F.lit(BEFORE)).alias("before"))
        return F.struct(end.alias("at"), F.concat(found["spans"], F.array(span)).alias("spans"))

    matched = F.filter(pieces, lambda x: x["hit"].isNotNull())
    walked = F.aggregate(matched, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), add, lambda x: x["spans"])
    return F.when(F.size(hits) > 0, walked).otherwise(nothing)


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right: every second digit from the right counts double, less 9 if over 9."""
    value = lambda x, i: x.cast("int") * (1 + i % 2) - F.when((i % 2 == 1) & (x > "4"), 9).otherwise(0)
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0), lambda a, b: a + b) % 10 == 0


def _validator(kind: str):
    """Condition that a match of the kind's pattern must meet."""
    def valid(span: Column) -> Column:
        digits = F.regexp_replace(span["hit"], "[^0-9]", "")
        if kind == "ip":
            return span["hit"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
        if kind == "card":
            return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)
        return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)
    return valid


def _placed(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda x: F.struct(F.lit(kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end")))


def _features(candidate: Column) -> dict[str, Column]:
    hit, before = candidate["hit"], F.lower(candidate["before"])
    led_by = lambda words: before.rlike(r"(?:^|[^\p{L}])(?:" + "|".join(words) + r")[\s\"'=:]*$")
    return {"long": F.length(hit) >= 16, "digits_only": hit.rlike("^[0-9]+$"), "hexadecimal": hit.rlike("^[0-9a-f]+$"),
            "upper_case": hit.rlike("^[0-9A-Z]+$"), "assigned": before.rlike(r"[=:]\s*[\"']?$"),
            "secret_word": led_by(SECRET_WORDS), "harmless_word": led_by(HARMLESS_WORDS)}


def _votes(known: Column, hit: Column, features: dict[str, Column]) -> dict[str, Column]:
    """1 for personal, -1 for harmless, 0 for no opinion."""
    return {"shape": F.when(known, 1).when(features["digits_only"], -1).when(F.replace(hit, F.lit(" ")).rlike(KEY_SHAPES), 1).otherwise(0),
            "gazetteer": F.when(features["secret_word"], 1).when(features["harmless_word"], -1).otherwise(0),
            "context": F.when(features["assigned"], 1).when(features["digits_only"] | ~features["long"], -1).otherwise(0)}


def estimate_votes(votes: np.ndarray, counts: np.ndarray, known: np.ndarray | None = None, rounds: int = 50) -> np.ndarray:
    """Probability that each vote combination marks personal data, by expectation-maximisation.

    ``known`` marks those that do for sure.  They tell how reliable the labelers
    are, but not how common personal data are among the others.  Labelers are taken as independent given the truth.  Each starts as right in
    four of five votes, and four such votes stay in every estimate.
    """
    known = np.zeros(len(votes), bool) if known is None else known
    right, share = np.full(votes.shape[1], 0.8), 0.5
    for _ in range(rounds):
        odds = np.log(share / (1 - share)) + votes @ np.log(right / (1 - right))
        personal = np.where(known, 1.0, 1 / (1 + np.exp(-odds)))
        agree = np.where(votes > 0, personal[:, None], 1 - personal[:, None]) * (votes != 0) * counts[:, None]
        right = np.clip((agree.sum(axis=0) + 4) / (((votes != 0) * counts[:, None]).sum(axis=0) + 5), 0.55, 0.99)
        share = np.clip((personal @ (counts * ~known) + 1) / (counts[~known].sum() + 2), 0.05, 0.95)
    return personal


def train_classifier(features: np.ndarray, labels: np.ndarray, counts: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Weights (the first is the bias) of a logistic regression on soft labels, by Newton's method."""
    rows, weights = np.column_stack([np.ones(len(features)), features]), np.zeros(features.shape[1] + 1)
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-rows @ weights))
        slope = rows.T @ (counts * (labels - guess)) - weights
        curve = (rows * (counts * guess * (1 - guess))[:, None]).T @ rows + np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def _classifier(candidates: DataFrame) -> np.ndarray:
    """The span classifier, from the counts of all combinations of votes and features in the corpus.

    Candidates within base spans only show how reliable the labelers are: the
    classifier never judges them, and by its features a card number is any number.
    """
    found = (candidates.select(F.explode("_candidates").alias("c")).groupBy("c.votes", "c.features", "c.known").count()
             .orderBy("votes", "features", "known").collect())
    if not found:
        return np.zeros(len(_FEATURES) + 1)
    votes, features = (np.array([r[i] for r in found], float) for i in (0, 1))
    counts, known = np.array([r["count"] for r in found], float), np.array([r["known"] for r in found])
    return train_classifier(features[~known], estimate_votes(votes, counts, known)[~known], counts[~known])


def find_personal_data(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``base_spans`` and ``other_spans``: arrays of kind, start and end in code points (end exclusive).

    Base spans are the valid matches of ``PATTERNS``, by kind and then start.
    Other spans are the keys that the classifier takes for personal; none
    overlaps a base span.  Null text has none.  Columns of these names are
    replaced; ``keep`` names the columns to carry, by default all.
    """
    text = text_or_empty("text")
    valid = [_placed(kind, F.filter(f"_{kind}", _validator(kind))) for kind in PATTERNS]

    def judged(x: Column) -> Column:
        features = _features(x)
        known = F.exists("_base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"]))
        votes = F.array(*_votes(known, x["hit"], features).values())
        return F.struct(x["start"].alias("start"), x["end"].alias("end"), known.alias("known"), votes.alias("votes"),
                        F.array(*[features[f].cast("int") for f in _FEATURES]).alias("features"))

    carried = docs.columns if keep is None else keep
    rows = stored(docs.select(*carried, *[_spans(text, p).alias(f"_{k}") for k, p in PATTERNS.items()],
                              _spans(text, _KEY).alias("_keys"))
                  .withColumn("_base", F.concat(*valid))
                  .select(*carried, "_base", F.transform("_keys", judged).alias("_candidates")))
    bias, *weights = (float(w) for w in _classifier(rows))

    def personal(x: Column) -> Column:
        return ~x["known"] & (reduce(lambda a, b: a + b, [x["features"][i] * w for i, w in enumerate(weights)]) + bias > 0)

    other = _placed(OTHER, F.filter("_candidates", personal))
    return (without(rows, "base_spans", "other_spans").withColumns({"base_spans": F.col("_base"), "other_spans": other})
            .drop("_base", "_candidates"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers and places of personal data in every document."""
    found = find_personal_data(read_columns(spark, data_dir, "documents", "doc_id", "text"), keep=["doc_id"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    kinds = F.transform("base_spans", lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base_spans")), 256).alias("base_sha256"),
                        listed(F.concat("base_spans", "other_spans")).alias("spans"))

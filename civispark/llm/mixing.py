"""Sampling rates that bring a corpus to target weights of its domains.

Documents belong to domains softly. A naive Bayes classifier, trained on a
labelled table, gives every document its posterior over the domains; its features
are whole words as hashes, of which the model keeps the most telling. In scripts
written without spaces, each character is a word. Projected-gradient least squares
then fits a nonnegative rate per document - how often to sample it - such that
the expected tokens of each domain meet their targets.

A gradient has one number per domain. It is scaled by the curvature over the
documents whose rate can still change, a small matrix summed in the same pass, so
that a few passes suffice. Rates are recomputed from the steps so far: a pass is one
aggregation over a narrow table and nothing per document leaves the executors.
"""

from __future__ import annotations

import warnings

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civispark.llm.workspace import stored

#: Labelled documents that the classifier is trained on, and words that it keeps. The many
#: words that say little would outvote the few that mark a small domain.
TRAINING_ROWS, WORDS = 20_000, 10_000
#: Largest distance of a domain from its target, as a share of all tokens.
TOLERANCE = 1e-4
#: Share of the squared distance that a pass must gain for the fit to go on.
PROGRESS = 0.03
_PRIOR = 0  # in place of a word's hash
_UNSPACED = "".join(rf"\p{{Is{script}}}" for script in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))
_WORD, _SPACED_WORD = rf"[{_UNSPACED}]|[^\s\p{{Z}}{_UNSPACED}]+", r"[^\s\p{Z}]+"
#: Holds every character of the unspaced scripts; a cheap test that most texts fail.
_MAY_BE_UNSPACED = r"[\x{0E00}-\x{10FFFF}&&[^\x{2000}-\x{2BFF}]]"


def _words(rows: DataFrame) -> DataFrame:
    """One row per word, and one more without a word per document, after the columns of ``rows`` but ``text``."""
    text = F.coalesce("text", F.lit(""))
    words = F.when(text.rlike(_MAY_BE_UNSPACED), F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))).otherwise(F.regexp_extract_all(text, F.lit(_SPACED_WORD), F.lit(0)))
    others = [c for c in rows.columns if c != "text"]
    rows = rows.select(*others, F.concat(words, F.array(F.lit(None).cast("string"))).alias("words"))
    rows = rows.select(*others, F.greatest(F.size("words") - 1, F.lit(1)).alias("n_tokens"), F.explode("words").alias("word"))
    return rows.select(*others, "n_tokens", F.when(F.col("word").isNull(), _PRIOR).otherwise(F.xxhash64("word")).alias("word"))


def train(documents: DataFrame, labels: DataFrame, domains: list[str]) -> DataFrame:
    """``(word, w0, w1, ...)``: the log likelihood of each word in each domain, at most ``WORDS`` rows.

    ``labels`` has ``id`` and ``domain``. Labels of other domains are ignored; a
    domain without labelled documents keeps the smoothed minimum.
    """
    labels = labels.where(F.col("domain").isin(domains) & F.col("id").isNotNull()).select("id", "domain").distinct()
    chosen = labels.where(F.pmod(F.xxhash64("id"), F.lit(max(1, labels.count()))) < TRAINING_ROWS)
    words = _words(documents.select("id", "text").join(F.broadcast(chosen), "id"))
    counts = words.groupBy("word").agg(*[F.count_if(F.col("domain") == d).alias(f"n{k}") for k, d in enumerate(domains)])
    counts = stored(documents.sparkSession, counts, "word-counts")
    sizes = counts.where(F.col("word") != _PRIOR).agg(*[F.coalesce(F.sum(f"n{k}"), F.lit(0)) for k in range(len(domains))]).first()
    rows = counts.where(F.col("word") == _PRIOR).first()
    prior = [rows[f"n{k}"] if rows else 0 for k in range(len(domains))]
    weights = [F.log((F.col(f"n{k}") + 0.1) / (n + 1000)) for k, n in enumerate(sizes)]
    mean = sum(weights[1:], weights[0]) / len(weights)
    model = counts.where(F.col("word") != _PRIOR).select("word", sum([F.col(f"n{k}") for k in range(len(domains))], F.lit(0)).alias("n"), *[(w - mean).alias(f"w{k}") for k, w in enumerate(weights)])
    telling = F.col("n") * (F.greatest(*[f"w{k}" for k in range(len(domains))], F.lit(0.0)) - F.least(*[f"w{k}" for k in range(len(domains))], F.lit(0.0)))
    model = model.orderBy(telling.desc(), "word").limit(WORDS - 1).drop("n")
    start = documents.sparkSession.range(1).select(F.lit(_PRIOR).cast("long").alias("word"), *[F.log(F.lit((n + 1.0) / (sum(prior) + len(domains)))).alias(f"w{k}") for k, n in enumerate(prior)])
    return model.union(start)


def memberships(documents: DataFrame, model: DataFrame, domains: list[str]) -> DataFrame:
    """``(id, n_tokens, membership)``: each document's words and its posterior over ``domains``."""
    words = _words(documents.select(F.monotonically_increasing_id().alias("row"), "id", "text"))
    scores = words.join(F.broadcast(model), "word").groupBy("row").agg(F.first("id").alias("id"), F.first("n_tokens").alias("n_tokens"), *[F.sum(f"w{k}").alias(f"w{k}") for k in range(len(domains))])
    top = F.greatest(*[f"w{k}" for k in range(len(domains))], F.lit(float("-inf")))
    shares = [F.exp(F.col(f"w{k}") - top) for k in range(len(domains))]
    return scores.select("id", "n_tokens", F.array(*[s / sum(shares[1:], shares[0]) for s in shares]).alias("membership"))


def fit_rates(members: DataFrame, targets: list[float]) -> DataFrame:
    """``members`` with ``rate``: nonnegative, starting from 1, expected tokens per domain at ``targets``.

    ``targets`` are shares of the corpus's tokens. Targets that no rates can
    reach, such as that of a domain without documents, are approached in least
    squares for as long as passes gain, with a warning that names the distance left.
    """
    domains = range(len(targets))
    pairs = [(j, k) for j in domains for k in domains if j <= k]
    steps: list[list[float]] = []

    def rated() -> DataFrame:
        if not steps:
            return members.withColumn("rate", F.lit(1.0))
        past = F.array(*[F.array(*map(F.lit, g)) for g in steps])
        slope = lambda g: sum((g[k] * F.col("membership")[k] for k in domains), F.lit(0.0))
        return members.withColumn("rate", F.aggregate(past, F.lit(1.0), lambda r, g: F.greatest(F.lit(0.0), r - slope(g))))

    def measured() -> tuple[np.ndarray, np.ndarray]:
        """Expected tokens of each domain, and how they move together when the rates above zero change."""
        belongs = [F.col("membership")[k] for k in domains]
        tokens = [F.sum(F.col("rate") * F.col("n_tokens") * m) for m in belongs]
        moving = [F.sum(F.when(F.col("rate") > 0, F.col("n_tokens") * belongs[j] * belongs[k])) for j, k in pairs]
        found = [x or 0.0 for x in rated().agg(*tokens, *moving).first()]
        curvature = np.zeros((len(targets), len(targets)))
        for (j, k), x in zip(pairs, found[len(targets) :], strict=True):
            curvature[j, k] = curvature[k, j] = x
        return np.array(found[: len(targets)]), curvature

    now, curvature = measured()
    total, mass = now.sum(), now
    reached = mass > 1e-9 * total
    scale = np.divide(1.0, np.sqrt(mass), out=np.zeros_like(mass), where=reached)
    plain, best = None, np.inf
    while True:
        off = now - np.array(targets) * total
        distance = float((off[reached] ** 2 / mass[reached]).sum())
        if np.abs(off[reached]).max(initial=0.0) <= TOLERANCE * total:
            break
        if plain is not None and distance > best * (1 - PROGRESS):
            # the long step did not pay; residuals weighted by the domains' sizes have a Hessian below 1, so this one is safe
            steps[-1], plain = plain, None
        elif plain is None and distance > best * (1 - PROGRESS):
            break
        else:
            best = distance
            plain = np.divide(off, mass, out=np.zeros_like(off), where=reached).tolist()
            steps.append(np.linalg.lstsq(curvature * scale[:, None], off * scale, rcond=1e-12)[0].tolist())
        now, curvature = measured()
    left = np.abs(off).max(initial=0.0)
    if left > TOLERANCE * total:
        warnings.warn(f"sampling rates leave a domain {left / total:.4f} of all tokens from its target", stacklevel=2)
    return rated()


def mix(spark: SparkSession, documents: DataFrame, labels: DataFrame, targets: dict[str, float], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(<id_column>, n_tokens, domain, membership, rate)``, one row per row of ``documents``.

    ``labels`` has ``id`` and ``domain``; ``targets`` names every domain and the
    share of the corpus's tokens it should get. ``domain`` is the likeliest one.
    A null or empty text counts as one empty word and gets the prior. Without
    labels all domains are equally likely.
    """
    domains = sorted(targets)
    documents = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    members = stored(spark, memberships(documents, train(documents, labels, domains), domains), "members")
    rates = fit_rates(members, [targets[d] for d in domains])
    likeliest = F.array(*map(F.lit, domains))[F.array_position("membership", F.array_max("membership")).cast("int") - 1]
    return rates.select(F.col("id").alias(id_column), "n_tokens", likeliest.alias("domain"), "membership", "rate")

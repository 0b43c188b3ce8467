"""Classify document quality by perplexity under an n-gram model trained on trusted text."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from battedball.llm import tasks
from battedball.llm.perplexity import score_perplexity, train_ngram_model
from battedball.operators.joins import skew_safe_join

HOLDOUT_MODULUS = 10
MIN_HOLDOUT_DOCS = 5
_QUANTILE_ACCURACY = 10_000


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the ids of documents labeled high quality and never labeled low quality or toxic."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic")
    )
    return doc_labels.filter("quality = 1 AND NOT toxic <=> 1").select("doc_id")


def classify_by_perplexity(
    docs: DataFrame,
    trusted_docs: DataFrame,
    trusted_quantile: float = 0.99,
    margin: float = 4.0,
) -> DataFrame:
    """Return ``doc_id, lang, n_tokens, perplexity, threshold, kept`` per distinct ``doc_id``.

    The model is trained on the documents whose ``doc_id`` is in ``trusted_docs``, with a tenth of
    their texts held out to measure perplexity on unseen clean text. Each language's threshold is
    ``margin`` times the ``trusted_quantile`` perplexity of its distinct holdout texts, so
    low-quality documents cannot shift it. The margin allows for the high perplexity variance of
    short clean documents. A language with no trusted text falls back to ``margin`` times the median
    over all its distinct texts, which assumes most of them are clean. Quantiles have a rank error
    of at most 0.01%.

    The threshold is inclusive, and all documents are kept if none are trusted. A null ``lang`` is
    treated as a separate language. Null texts and ids are handled as in ``score_perplexity``; rows
    with the same id are classified together, under their alphabetically first language.
    """
    corpus = docs.select(
        tasks.document_key().alias("doc_id"),
        "lang",
        tasks.sanitize_text().alias("text"),
    )
    corpus = corpus.withColumn("digest", F.xxhash64("text"))
    with tasks.prompt_shuffle_cleanup(docs.sparkSession):
        trusted_doc_ids = tasks.materialize(
            trusted_docs.select("doc_id").distinct(), "trusted-ids"
        )
        with tasks.stored_briefly(
            skew_safe_join(corpus, trusted_doc_ids, ["doc_id"]), "trusted-texts"
        ) as trusted_texts:
            examples = _add_holdout_flag(trusted_texts)
            holdout_docs = tasks.materialize(
                examples.filter("held_out").drop("text"), "held-out-ids"
            )
            model = train_ngram_model(examples.filter("NOT held_out"))
    scores = score_perplexity(corpus, model)

    flagged_docs = (
        corpus.drop("text")
        .withColumn("held_out", F.lit(False))
        .unionByName(holdout_docs)
    )
    doc_metadata = flagged_docs.groupBy("doc_id").agg(
        F.min("lang").alias("lang"),
        F.min("digest").alias("digest"),
        F.max("held_out").alias("held_out"),
    )
    scored_docs = tasks.materialize(doc_metadata.join(scores, "doc_id"), "perplexities")
    # Wrap the language in a struct to make the join key null-safe.
    scored_docs = scored_docs.withColumn("group", F.struct("lang"))

    duplicate_groups = scored_docs.groupBy("group", "digest", "perplexity")
    distinct_texts = duplicate_groups.agg(F.max("held_out").alias("held_out"))
    holdout_perplexity = F.when(F.col("held_out"), F.col("perplexity"))
    baseline_perplexity = F.coalesce(
        F.percentile_approx(holdout_perplexity, trusted_quantile, _QUANTILE_ACCURACY),
        F.percentile_approx("perplexity", 0.5, _QUANTILE_ACCURACY),
    )
    thresholds = distinct_texts.groupBy("group").agg(
        (baseline_perplexity * margin).alias("threshold")
    )
    with_thresholds = skew_safe_join(
        scored_docs, tasks.materialize(thresholds, "thresholds"), ["group"]
    )
    is_kept = (F.col("perplexity") <= F.col("threshold")).alias("kept")
    return with_thresholds.select(
        "doc_id", "lang", "n_tokens", "perplexity", "threshold", is_kept
    )


def _add_holdout_flag(examples: DataFrame) -> DataFrame:
    """Add a ``held_out`` flag, split by text ``digest`` so duplicates cannot leak into training.

    A language with few texts holds out up to half of them to reach ``MIN_HOLDOUT_DOCS``. Otherwise
    its holdout set could be empty, or contain only a near-duplicate of a training text, which has
    far lower perplexity than typical clean text.
    """
    hash_bucket = F.pmod("digest", F.lit(HOLDOUT_MODULUS))
    lang_window = Window.partitionBy("lang")
    distinct_texts = examples.select("lang", "digest").distinct()
    ranked = distinct_texts.withColumn(
        "place", F.row_number().over(lang_window.orderBy(hash_bucket, "digest"))
    )
    candidates = ranked.filter(F.col("place") <= 2 * MIN_HOLDOUT_DOCS)
    flagged = candidates.withColumn(
        "due", F.col("place") <= F.ceil(F.count("*").over(lang_window) / 2)
    )
    forced_holdout = tasks.materialize(
        flagged.filter("due").select("digest", "due").distinct(), "held-out"
    )
    joined = skew_safe_join(examples, forced_holdout, ["digest"], "left")
    return joined.withColumn(
        "held_out", (hash_bucket == 0) | F.col("due").isNotNull()
    ).drop("due")

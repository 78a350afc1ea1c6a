"""Quality filtering by perplexity under a language model trained on trusted text."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.llm import kneser_ney
from forgepulse.llm.corpus import checkpoint_to_storage, deduplicate_documents
from forgepulse.operators.skew import lookup_join
from forgepulse.storage import materialize, release_snapshots

# Quantiles are exact over log perplexities rounded up to multiples of this width.
HISTOGRAM_BIN_WIDTH = 0.001


def filter_by_perplexity(
    docs: DataFrame, trusted: DataFrame, quantile: float = 0.99, order: int = 3
) -> DataFrame:
    """Return each document's `perplexity`, its language's `threshold`, and a `kept` flag.

    `trusted` lists the `doc_id` of high-quality documents and is split in half by a hash of the
    id. One half trains the model. The other is held out to measure how unseen good text scores,
    and its per-language `quantile` is the threshold. A language with no held-out documents falls
    back to the quantile of all its documents. `tier` is the document's perplexity tercile within
    its language: `head`, `middle` or `tail`.

    A null `lang` is treated as a separate language. A text without words has a null perplexity and
    is not kept. The threshold is inclusive. See `deduplicate_documents` for how ids and other
    columns are handled.
    """
    docs = deduplicate_documents(docs, "lang")
    trusted = materialize(trusted.select(F.col("doc_id").cast("bigint")).distinct())
    trusted = trusted.withColumn("held_out", F.xxhash64("doc_id") % 2 != 0)
    train_docs = lookup_join(docs, trusted.where("NOT held_out"), ["doc_id"], "semi")
    model = kneser_ney.train(train_docs, order)
    scored = checkpoint_to_storage(
        kneser_ney.perplexities(docs, model)
        .join(docs.drop("text"), "doc_id")
        .join(trusted, "doc_id", "left")
        .withColumns(
            {
                "language": F.xxhash64("lang"),
                "step": F.ceil(F.log("perplexity") / HISTOGRAM_BIN_WIDTH),
            }
        )
    )
    release_snapshots(model.weights)

    bin_idx = F.col("step")
    tier = F.when(bin_idx <= F.col("head"), "head").when(
        bin_idx <= F.col("middle"), "middle"
    )
    cutoffs = materialize(_quantile_cutoffs(scored, quantile))
    return lookup_join(scored, cutoffs, ["language"], "left").select(
        "doc_id",
        "lang",
        "n_words",
        "perplexity",
        F.exp(F.col("limit") * HISTOGRAM_BIN_WIDTH).alias("threshold"),
        tier.when(bin_idx.isNotNull(), "tail").alias("tier"),
        F.coalesce(bin_idx <= F.col("limit"), F.lit(False)).alias("kept"),
    )


def _quantile_cutoffs(scored: DataFrame, quantile: float) -> DataFrame:
    """Find each language's quantile bins. Window functions run only on the aggregated histogram."""
    by_language = Window.partitionBy("language")

    def cumulative_fraction(count_col: str) -> Column:
        return F.try_divide(
            F.sum(count_col).over(by_language.orderBy("step")),
            F.sum(count_col).over(by_language),
        )

    def quantile_bin(cdf_col: str, fraction: float) -> Column:
        return F.min(F.when(F.col(cdf_col) >= fraction, F.col("step")))

    return (
        scored.where("step IS NOT NULL")
        .groupBy("language", "step")
        .agg(F.count("*").alias("every"), F.count_if("held_out").alias("unseen"))
        .withColumns({name: cumulative_fraction(name) for name in ("every", "unseen")})
        .groupBy("language")
        .agg(
            quantile_bin("every", 1 / 3).alias("head"),
            quantile_bin("every", 2 / 3).alias("middle"),
            F.coalesce(
                quantile_bin("unseen", quantile), quantile_bin("every", quantile)
            ).alias("limit"),
        )
    )

"""Topic modeling on extracted page text."""

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    broadcast,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    log,
    nullif,
    size,
    sort_array,
    struct,
)

from crawlsieve.functions.text import terms
from crawlsieve.operators.text_mining import current_texts
from crawlsieve.scaling import limits
from crawlsieve.scaling.joins import with_key_total
from crawlsieve.scaling.scratch import materialize, materialize_with_metrics
from crawlsieve.scaling.windows import get_top_n_per_key

# Weight of a term's in-topic frequency versus its lift in the relevance score (Sievert and
# Shirley, "LDAvis: A Method for Visualizing and Interpreting Topics", 2014).
_FREQUENCY_WEIGHT = 0.6
# These keep large topics from absorbing small ones: low smoothing over the many features, a first
# update that replaces the random initialization, and a document prior that favors topic mixtures.
_LDA_PARAMS = {
    "topicConcentration": 0.001,
    "learningOffset": 0.001,
    "docConcentration": [2.0],
    "optimizeDocConcentration": False,
}


def assign_topics(
    texts: DataFrame,
    num_topics: int = 10,
    num_terms: int = 8,
    num_features: int = 2**16,
    max_iter: int = 20,
) -> DataFrame:
    """Return each page's dominant ``topic``, that topic's ``weight`` and its ``topic_terms``.

    Fits latent Dirichlet allocation in ``max_iter`` passes over the whole corpus. Terms are hashed
    into ``num_features`` buckets, which fixes the model size without dropping any term, so only
    pages with no terms have no topic. A topic's terms are counted over the pages assigned to it.
    """
    tokenized = current_texts(texts).select("url", terms(col("text")).alias("terms"))
    pages, metrics = materialize_with_metrics(
        tokenized, worded=count_if(size("terms") > 0)
    )
    weights = lit(None).cast("array<double>")
    if metrics["worded"]:
        # Inference costs far more per byte than a scan, so size the partitions by row count.
        # Together with the sort, this also makes the random initialization deterministic.
        spark = texts.sparkSession
        num_partitions = limits.tasks_for(
            spark, metrics["worded"], limits.get_max_group_rows(spark)
        )
        repartitioned = pages.repartition(num_partitions, "url").sortWithinPartitions(
            "url"
        )
        hashing_tf = HashingTF(
            numFeatures=num_features, inputCol="terms", outputCol="features"
        )
        counts = hashing_tf.transform(repartitioned)
        lda = LDA(
            k=num_topics, maxIter=max_iter, subsamplingRate=1.0, seed=0, **_LDA_PARAMS
        )
        pages = lda.fit(counts).transform(counts)
        weights = vector_to_array("topicDistribution")

    weight = nullif(array_max("weights"), lit(0.0))
    topic = array_position("weights", weight).cast("int") - 1
    page_topics = materialize(
        pages.withColumn("weights", weights).select(
            "url", topic.alias("topic"), weight.alias("weight"), "terms"
        )
    )
    # The top terms have one row per topic, so they are small enough to broadcast.
    joined = page_topics.join(
        broadcast(_get_top_topic_terms(page_topics, num_terms)), "topic", "left"
    )
    return joined.select("url", "topic", "weight", "topic_terms")


def _get_top_topic_terms(page_topics: DataFrame, num_terms: int) -> DataFrame:
    """Return each topic's top terms by in-topic frequency, discounted by corpus frequency."""
    grouped = page_topics.select("topic", explode("terms").alias("term")).groupBy(
        "topic", "term"
    )
    counts = with_key_total(grouped.count(), "term", "count", "overall")
    relevance = log("count") - (1 - _FREQUENCY_WEIGHT) * log("overall")
    sorted_terms = sort_array(collect_list(struct("position", "term")))
    top_terms = get_top_n_per_key(
        counts, ["topic"], [relevance.desc(), "term"], num_terms
    )
    return top_terms.groupBy("topic").agg(sorted_terms["term"].alias("topic_terms"))

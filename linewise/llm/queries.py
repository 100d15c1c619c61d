"""The corpus operators applied to whole tables, one function of ``(spark, folder)`` each.

``folder`` holds ``documents`` (``doc_id``, ``text``, ...), ``labels`` (``doc_id``,
``quality``, ``toxic``), ``benchmark`` (``item_id``, ``text``) and ``embeddings``
(``vec_id``, ``embedding``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.collocations import collocations
from linewise.llm.decontaminate import find_items, n_marked
from linewise.llm.katz import score_texts, train
from linewise.llm.near_copies import similarity_classes
from linewise.llm.nearest import nearest_neighbours
from linewise.llm.notices import find_notices
from linewise.llm.packing import pack
from linewise.llm.pii import PATTERN_KINDS, find_personal_data
from linewise.llm.quality import learn_rules, score_quality
from linewise.llm.repeats import remove_repeats
from linewise.llm.spelling import spelling_groups
from linewise.llm.toxicity import learn_lexicon, score_toxicity
from linewise.session import table

GOOD_FROM = 0.3
TOXIC_FROM = 0.5


def fold() -> Column:
    """One of five groups of documents, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5


def labelled(spark: SparkSession, folder: str, label: str) -> DataFrame:
    """``text`` and ``label`` of the labelled documents that may be learned from."""
    labels = table(spark, folder, "labels").where(fold() != 0).groupBy("doc_id").agg(F.max(label).alias(label))
    return table(spark, folder, "documents").join(labels, "doc_id").select("text", label)


def scored(docs: DataFrame, good_from: float) -> DataFrame:
    """The result columns of a classifier; ``docs`` has its ``score``."""
    predicted = (F.col("score") >= good_from).cast("int")
    return docs.select("doc_id", (fold() == 0).alias("held_out"), "score", predicted.alias("predicted"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of similar texts that each document belongs to, and its number of links."""
    return similarity_classes(table(spark, folder, "documents").select("doc_id", "text"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which items."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = find_items(docs, table(spark, folder, "benchmark"))
    items = F.col("found.items")
    return found.select(
        "doc_id",
        "found.n_words",
        n_marked().alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (n_marked() > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labels."""
    ensemble = learn_rules(labelled(spark, folder, "quality"))
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return scored(score_quality(docs, ensemble), GOOD_FROM)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels."""
    lexicon = learn_lexicon(labelled(spark, folder, "toxic"))
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return scored(score_toxicity(docs, lexicon), TOXIC_FROM)


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence and copyright notices in every document."""
    found = find_notices(table(spark, folder, "documents").select("doc_id", "text"))
    places, phrases = F.col("found.places"), F.col("found.phrases")
    labels = F.array_sort(F.array_union(phrases, F.col("found.notices.label")))
    return found.select(
        "doc_id",
        "found.n_words",
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        F.array_join(phrases, ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        "found.score",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(table(spark, folder, "documents"), tokenizer)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = table(spark, folder, "embeddings")
    return nearest_neighbours(vectors.where("vec_id % 100 = 0"), vectors)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where personal data stands in every document, and how many checked patterns of each kind."""
    found = find_personal_data(table(spark, folder, "documents").select("doc_id", "text"))
    counted = lambda kind: F.size(F.filter("checked", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *map(counted, PATTERN_KINDS),
        F.sha2(listed("checked").cast("binary"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document, learned from four fifths of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold() == 1
    model = train(docs.where(~held_out))
    scores = score_texts(docs, model)
    train_tokens = F.lit(model.total).cast("long").alias("train_tokens")
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", train_tokens, "base_score", "score")


def spelling_variants(spark: SparkSession, folder: str, least: int = 5) -> DataFrame:
    """Words of Latin letters that stand at least ``least`` times in the documents, with their usual spellings.

    One in 199 words, chosen by a checksum of document and word, loses a letter
    first, so that the texts hold misspellings of every frequent word.
    """
    docs = table(spark, folder, "documents")
    upper = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    lowered = F.translate("text", upper, upper.lower())
    runs = docs.select(
        F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":")).alias("prefix"),
        F.explode(F.regexp_extract_all(lowered, F.lit("[A-Za-z\u00C0-\u00FF]+"), F.lit(0))).alias("run"),
    )
    # One letter may go, so shorter words never count.
    runs = runs.where(F.length("run") >= 6).withColumn("sum", F.crc32(F.concat("prefix", "run").cast("binary")))
    at = (F.col("sum") % F.length("run")).cast("int")
    less = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
    words = runs.select(F.when(F.col("sum") % 199 == 0, less).otherwise(F.col("run")).alias("word"))
    return spelling_groups(words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least))


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(table(spark, folder, "documents").select("text", "lang"))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands elsewhere too, in passages of 35 words and more, and a digest of the rest."""
    cleaned = remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))

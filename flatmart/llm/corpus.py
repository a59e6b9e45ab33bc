"""Corpus table readers and settings shared by the queries and the pipeline."""

import math
import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatmart.llm.tokens.vocabulary import Vocabulary
from flatmart.operators.sizes import input_bytes

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
TOKENIZER_FILE = "piece_bpe_32k.model"
# `_TASK_BYTES` of text justifies a task, but Spark does not split files below `_SPLIT_BYTES`.
_TASK_BYTES, _SPLIT_BYTES = 2**19, 2**22


@dataclass(frozen=True)
class Corpus:
    """Reader for `<table>.parquet` files or folders at any location that Spark can read."""

    spark: SparkSession
    folder: str

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")

    @property
    def documents(self) -> DataFrame:
        """Text documents, with the columns in `DOCUMENT_COLUMNS`."""
        return repartition_if_small(self._read("documents"))

    @property
    def pages(self) -> DataFrame:
        """Raw web pages: page_id, url, html."""
        return repartition_if_small(self._read("pages"))

    @property
    def embeddings(self) -> DataFrame:
        """Embedding vectors: vec_id, embedding."""
        return self._read("embeddings")

    @property
    def benchmark(self) -> DataFrame:
        """Evaluation items that must not be trained on: item_id, text."""
        return self._read("benchmark")

    @property
    def training_labels(self) -> DataFrame:
        """The toxicity labels (doc_id, toxic) that are not held out for evaluation."""
        return self._read("labels").filter(~is_toxicity_holdout())


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table too small to be read by all cores, using at most one partition per core.

    Every task loads a model, so the task count must not follow `spark.sql.shuffle.partitions`.
    """
    size_bytes = input_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    if not _TASK_BYTES < size_bytes < cores * _SPLIT_BYTES:
        return df
    return df.repartition(min(cores, math.ceil(size_bytes / _TASK_BYTES)))


def is_toxicity_holdout() -> Column:
    """Return true for the fifth of documents held out from toxicity model training."""
    return _in_fold(0, 5)


def is_language_holdout() -> Column:
    """Return true for the third of documents held out from language identification training."""
    return _in_fold(1, 3)


def _in_fold(fold: int, num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def load_default_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load `TOKENIZER_FILE` from `folder`, defaulting to the TOKENIZER_DIR environment variable."""
    return Vocabulary.load(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )

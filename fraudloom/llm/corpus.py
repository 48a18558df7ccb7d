"""Reader for a corpus stored as a directory of Parquet tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fraudloom.storage import folders

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
}


@dataclass(frozen=True)
class Corpus:
    """Read-only access to the tables at `<folder>/<name>.parquet`, which have at least the columns in `TABLES`."""

    spark: SparkSession
    folder: str

    def read(self, table_name: str) -> DataFrame:
        return self.spark.read.parquet(
            folders.literally(f"{self.folder}/{table_name}.parquet")
        )

    @property
    def documents(self) -> DataFrame:
        return self.read("documents")

    @property
    def texts(self) -> DataFrame:
        return self.documents.select("doc_id", "text")

    @property
    def labels(self) -> DataFrame:
        return self.read("labels")

    @property
    def embeddings(self) -> DataFrame:
        return self.read("embeddings")

    @property
    def pages(self) -> DataFrame:
        return self.read("pages")

"""Build and publish the search index and serving tables from the cleaned catalog."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwright.operators import serving
from tillwright.operators.cells import MAX_CELLS, train_text_centroids
from tillwright.operators.descriptions import with_description
from tillwright.operators.encoding import (
    DEFAULT_ENCODER,
    TextEncoder,
    with_search_vector,
)
from tillwright.operators.scaling import FEATURES, Scaler, fit_scaler
from tillwright.operators.word_search import GLOSSARY_SCHEMA, build_glossary
from tillwright.plans.catalog_publish import Layout, publish_catalog
from tillwright.session import run_concurrently
from tillwright.sources import files
from tillwright.sources.scratch import checkpoint, scratch_scope
from tillwright.sources.tables import overwrite_table
from tillwright.sources.vector_index import VectorIndex

logger = logging.getLogger(__name__)

_RECORDS_SCHEMA = ", ".join(
    [serving.SERVING_SCHEMA, *(f"{column} double" for column in FEATURES.values())]
)


@dataclass(frozen=True)
class IndexEdition:
    """The search tables from one build. They share the same item ids and are immutable once published."""

    spark: SparkSession
    folder: str
    encoder_name: str

    @property
    def index(self) -> VectorIndex:
        return VectorIndex(self.spark, f"{self.folder}/index")

    def records(self) -> DataFrame:
        """Read the serving table, which has one record per item."""
        return self.spark.read.schema(_RECORDS_SCHEMA).parquet(f"{self.folder}/records")

    def items(self) -> DataFrame:
        """Return every indexed item with its `embedding` and record, as input for the search operators."""
        vectors_df = self.index.vectors().select(
            "item_id", F.col("vector").alias("embedding")
        )
        return vectors_df.join(self.records(), "item_id", "left")

    def glossary(self) -> DataFrame:
        """Read the glossary, which maps each searchable word to its catalog terms."""
        return self.spark.read.schema(GLOSSARY_SCHEMA).parquet(
            f"{self.folder}/glossary"
        )


@dataclass(frozen=True)
class SearchStore:
    """A versioned store with one subfolder per build under `editions`. Orders may be stored alongside it.

    An edition is committed by writing `edition.json` last, after its tables have been read back and validated.
    While a build is in progress, or if it fails, the previous edition continues to serve search.
    """

    spark: SparkSession
    folder: str

    def current(self) -> IndexEdition:
        """Return the latest published edition."""
        for edition_number in reversed(self._numbers()):
            if metadata := files.read_json(
                self.spark, f"{self._path(edition_number)}/edition.json"
            ):
                return IndexEdition(
                    self.spark, self._path(edition_number), metadata["encoder"]
                )
        raise FileNotFoundError(f"There is no published search store at {self.folder}.")

    def publish(
        self,
        products_df: DataFrame,
        encoder: TextEncoder = DEFAULT_ENCODER,
        max_cells: int = MAX_CELLS,
        lexicon: DataFrame | None = None,
    ) -> IndexEdition:
        """Publish the vector index, records, category and price indexes, id map and glossary as one edition.

        `lexicon` is the output of `learn_lexicon`, and adds shoppers' query words to the glossary.
        """
        edition = IndexEdition(
            self.spark, self._path(max(self._numbers(), default=0) + 1), encoder.name
        )
        with scratch_scope(self.spark):
            item_count = _validate_and_count_items(
                edition,
                _write_tables(edition, products_df, encoder, max_cells, lexicon),
            )
        files.write_json(
            self.spark,
            f"{edition.folder}/edition.json",
            {"encoder": encoder.name, "items": item_count},
        )
        logger.info("Published %d items to %s.", item_count, edition.folder)
        return edition

    def _numbers(self) -> list[int]:
        return sorted(
            int(name)
            for name in files.list_names(self.spark, f"{self.folder}/editions")
            if name.isdigit()
        )

    def _path(self, edition_number: int) -> str:
        return f"{self.folder}/editions/{edition_number:06d}"


def build_search_index(
    spark: SparkSession,
    csv_folder: str,
    output_folder: str,
    encoder: TextEncoder = DEFAULT_ENCODER,
    layout: Layout = "feed",
    max_cells: int = MAX_CELLS,
    lexicon: DataFrame | None = None,
) -> IndexEdition:
    """Clean the catalog files, encode the products and publish the search tables."""
    products_df = publish_catalog(spark, csv_folder, f"{output_folder}/catalog", layout)
    return SearchStore(spark, output_folder).publish(
        products_df, encoder, max_cells, lexicon
    )


def _write_tables(
    edition: IndexEdition,
    products_df: DataFrame,
    encoder: TextEncoder,
    max_cells: int,
    lexicon: DataFrame | None,
) -> DataFrame:
    """Write all of an edition's tables, and return the expected records for validation."""
    items_df, scaler = run_concurrently(
        edition.spark,
        lambda: serving.with_item_ids(with_description(products_df)),
        lambda: Scaler.from_table(edition.index.save_scaler(fit_scaler(products_df))),
    )
    records_df = scaler.standardize(items_df).select(
        *StructType.fromDDL(_RECORDS_SCHEMA).names
    )

    def write_vectors() -> None:
        encode = partial(with_search_vector, encoder=encoder)
        # Checkpoint because encoding is expensive with a real model, and training reads the vectors several times.
        vectors_df = checkpoint(
            encode(records_df.select("item_id", "description", *FEATURES.values()))
        )
        # Word vectors are cheap to recompute, so shuffle the much smaller descriptions instead.
        edition.index.save(
            vectors_df,
            train_text_centroids(vectors_df, max_cells),
            None if encoder.knows_meaning else encode,
        )

    run_concurrently(
        edition.spark,
        write_vectors,
        lambda: overwrite_table(records_df, f"{edition.folder}/records"),
        lambda: overwrite_table(
            serving.item_id_map(records_df), f"{edition.folder}/item_ids"
        ),
        lambda: overwrite_table(
            serving.list_category_members(records_df),
            f"{edition.folder}/by_category",
            "facet",
        ),
        lambda: overwrite_table(
            serving.rank_products_by_price(records_df), f"{edition.folder}/by_price"
        ),
        lambda: overwrite_table(
            build_glossary(records_df, lexicon), f"{edition.folder}/glossary"
        ),
    )
    return records_df


def _validate_and_count_items(edition: IndexEdition, expected_df: DataFrame) -> int:
    """Verify that the written records and vectors contain exactly the expected items, and return the item count."""

    def compute_fingerprint(df: DataFrame) -> DataFrame:
        return df.agg(F.count("*"), F.bit_xor(F.xxhash64("item_id")))

    tables = (expected_df, edition.records(), edition.index.vectors())
    expected_fingerprint, *actual_fingerprints = run_concurrently(
        edition.spark, *(compute_fingerprint(df).first for df in tables)
    )
    if any(fingerprint != expected_fingerprint for fingerprint in actual_fingerprints):
        raise RuntimeError(
            f"The tables written to {edition.folder} don't hold the expected {expected_fingerprint[0]} items."
        )
    return expected_fingerprint[0]

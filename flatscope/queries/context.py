"""Shared query context: landed inputs prepared for the jobs, and temporary storage."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from flatscope.ml.store import ModelStore
from flatscope.plans import enrichment, proximity, sale_loads, valuation
from flatscope.plans.history import import_history
from flatscope.sources.inputs import Inputs
from flatscope.storage.scratch import scratch_folder
from flatscope.storage.warehouse import AMENITY_TABLES, Warehouse

# The as-of date that queries use when no run date is given.
DEFAULT_RUN_DATE = date(2024, 4, 25)

INTEGRATED_TABLES = [
    "int_resale_prices",
    *(tables.located for tables in AMENITY_TABLES.values()),
]


class QueryContext(Inputs):
    """Access to the landed tables, with helpers that enrich the stored sales on demand."""

    def listed_sales(self) -> DataFrame:
        """Return the landed sales of all listed datasets, which are the input to a backfill."""
        return sale_loads.filter_by_datasets(
            self.read_checked("resale_rows"), self.datasets()
        )

    def deflated_flats(self) -> DataFrame:
        """Return the stored sales with their real (inflation-adjusted) price."""
        return enrichment.with_real_price(self.read("flats"), self.index())

    def flats_with_cbd_distance(self) -> DataFrame:
        """Return the stored sales with their distance to the central business district."""
        return enrichment.with_cbd_distance(self.read("flats"), self.landmark())

    def counted_flats(self) -> DataFrame:
        """Return the stored sales with their four amenity counts."""
        return proximity.with_amenity_counts(self.read("flats"), self.read("amenities"))

    def enriched_flats(self) -> DataFrame:
        """Return the stored sales with every derived column, computed on the fly."""
        deflated = enrichment.with_real_price(self.counted_flats(), self.index())
        return enrichment.with_cbd_distance(deflated, self.landmark())

    def valuation_examples(self) -> DataFrame:
        """Build the valuation forest's training and test examples from the stored sales."""
        return valuation.build_sale_examples(
            self.deflated_flats(), self.valuation_amenities(), self.read("town_regions")
        )

    def trial_warehouse(self, history_tables: Iterable[str] = ()) -> Warehouse:
        """Create a warehouse in scratch space, with ``history_tables`` seeded from the earlier loads."""
        warehouse = Warehouse(self.spark, scratch_folder(self.spark))
        import_history(self, warehouse, history_tables)
        return warehouse

    def trial_store(self) -> ModelStore:
        """Create an empty model store in scratch space."""
        return ModelStore(self.spark, scratch_folder(self.spark))

    def trial_valuation_store(self) -> ModelStore:
        """Create a model store in scratch space with a valuation forest trained on the stored sales."""
        store = self.trial_store()
        valuation.train_valuation_model(store, self.valuation_examples())
        return store

"""Geocoding through an external search service."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from flatmart.geocoding.responses import ResponseGeocoder
from flatmart.operators.reuse import materialize
from flatmart.sources.filesystem import Location
from flatmart.sources.search_service import HttpSearch, SearchService


@dataclass(frozen=True)
class LiveGeocoder:
    """Queries the search service for each street and parses responses with `ResponseGeocoder`.

    Requests already recorded in the `receipts` folder are skipped. Reuse the folder to resume an
    interrupted run, or use a new one to query the service again, for example after an outage.
    """

    service: SearchService
    receipts: Location

    @classmethod
    def over_http(
        cls, url: str, street_parameter: str, receipts_dir: Location
    ) -> "LiveGeocoder":
        """Create a geocoder that queries a service by HTTP GET with the default usage limits."""
        return cls(SearchService(HttpSearch(url, street_parameter)), receipts_dir)

    def __call__(self, streets: DataFrame) -> DataFrame:
        streets = materialize(streets)
        responses_df = materialize(
            self.service.fetch(streets, self.receipts.make_folder().uri())
        )
        return ResponseGeocoder(responses_df)(streets)

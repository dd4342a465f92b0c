"""Smoke tests on an input directory for model and sketch queries, which have no exact result."""

import pyarrow.compute as pc
import pytest

from cargolink.models import queries as models
from cargolink.reports import queries as reports
from tests.comparison import collect_rows
from tests.observation import find_slow_operators

# Each query's unique key columns and the estimate column that must not be null or NaN.
OUTPUT_COLUMNS = {
    models.estimate_voyage_weight: (
        ["imo", "poi_depart", "date_depart"],
        "predicted_mt",
    ),
    models.predict_transit_days: (["file"], "predicted_days"),
    models.predict_arrival_country: (["file"], "predicted_country"),
    models.classify_unmapped_grades: (["description"], "predicted_code"),
    models.learn_departure_matcher: (["file", "imo"], "date_depart"),
    models.cluster_unknown_companies: (["typed_name"], "cluster_name"),
    models.score_unusual_shipments: (["file"], "score"),
    reports.approx_ships_per_site: (["poi", "call_month"], "ships"),
    reports.approx_stay_quantiles: (["poi"], "p99_hours"),
    reports.approx_frequent_trades: (["shipper", "consignee"], "bills"),
}


@pytest.mark.background("sf0.001")
@pytest.mark.parametrize("query", OUTPUT_COLUMNS, ids=lambda query: query.__name__)
def test_returns_one_non_null_estimate_per_key(query, background_results):
    result, physical_plans = background_results[query].result()
    key_columns, estimate_column = OUTPUT_COLUMNS[query]
    assert len(set(collect_rows(result.select(key_columns)))) == result.num_rows > 0
    assert not pc.any(result[estimate_column].is_null(nan_is_null=True)).as_py()
    assert not find_slow_operators(physical_plans)

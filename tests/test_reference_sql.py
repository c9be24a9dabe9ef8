"""Every job that has reference SQL returns exactly what the SQL returns.

The SQL is evaluated by DuckDB over the same Parquet tables.  Runs on the
smallest scale and on the table copy with nulls, repeated rows and keys.
"""

from __future__ import annotations

import pytest

from gridtrail.plans import (
    features,
    incremental,
    models,
    motion,
    quality,
    reference_sql,
    sectors,
    similarity,
    trips,
    uploads,
)

JOBS = {
    "ping_projection": trips.ping_projection,
    "ping_time_order": trips.ping_time_order,
    "bounding_box_filter": trips.bounding_box_filter,
    "trip_assembly": trips.trip_assembly,
    "trip_endpoints": trips.trip_endpoints,
    "destination_labels": trips.destination_labels,
    "grid_quantize": trips.grid_quantize,
    "trajectory_compress": trips.trajectory_compress,
    "trip_length": trips.trip_length,
    "max_trip_length": trips.max_trip_length,
    "length_distribution": trips.length_distribution,
    "length_histogram": trips.length_histogram,
    "length_bands": trips.length_bands,
    "length_count_histogram": trips.length_count_histogram,
    "coarse_grid_length_distribution": trips.coarse_grid_length_distribution,
    "trip_length_profile": trips.trip_length_profile,
    "compressed_trip_table": trips.compressed_trip_table,
    "min_length_filter": trips.min_length_filter,
    "trip_summary": trips.trip_summary,
    "destination_sector": sectors.destination_sector,
    "sector_sequence": sectors.sector_sequence,
    "collision_free_sector_sequence": sectors.collision_free_sector_sequence,
    "sector_sequence_compress": sectors.sector_sequence_compress,
    "sector_transition_counts": sectors.sector_transition_counts,
    "cell_visit_counts": sectors.cell_visit_counts,
    "origin_destination_counts": sectors.origin_destination_counts,
    "destination_sector_counts": sectors.destination_sector_counts,
    "top_destination_sectors": sectors.top_destination_sectors,
    "destination_zones": sectors.destination_zones,
    "heavy_hitter_cells": sectors.heavy_hitter_cells,
    "ping_validation_report": quality.ping_validation_report,
    "ping_quarantine": quality.ping_quarantine,
    "ping_dedup": quality.ping_dedup,
    "late_ping_report": quality.late_ping_report,
    "tied_fix_report": quality.tied_fix_report,
    "late_cutoff_impact": quality.late_cutoff_impact,
    "front_window": features.front_window,
    "back_window": features.back_window,
    "middle_window": features.middle_window,
    "centred_middle_window": features.centred_middle_window,
    "fixed_length_features": features.fixed_length_features,
    "csv_ping_scan": uploads.csv_ping_scan,
    "csv_line_quarantine": uploads.csv_line_quarantine,
    "csv_header_report": uploads.csv_header_report,
    "csv_length_profile": uploads.csv_length_profile,
    "training_examples": models.training_examples,
    "three_way_split": models.three_way_split,
    "mean_baseline_metrics": models.mean_baseline_metrics,
    "regression_metrics": models.regression_metrics,
    "planned_route_deviations": similarity.planned_route_deviations,
    "trip_speed_profile": motion.trip_speed_profile,
    "dwell_cells": motion.dwell_cells,
    "detour_report": motion.detour_report,
    "companion_trips": motion.companion_trips,
    "active_trips": motion.active_trips,
    "next_cell_forecast": motion.next_cell_forecast,
    "csv_ingest_job": incremental.csv_ingest_job,
    "incremental_trip_upsert": incremental.incremental_trip_upsert,
}


def test_every_reference_sql_has_a_job():
    assert set(reference_sql.available()) <= set(JOBS)

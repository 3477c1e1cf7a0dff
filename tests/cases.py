"""Which job is checked against which SQL: query name -> (job, DuckDB SQL)."""

from __future__ import annotations

from tracklab import jobs
from tracklab.operators import dedup, discovery, features, markets, overlap, profile, sound, weights
from tracklab.plans import merge, reports
from tracklab.sources import catalog, ingest, lists, store


def sql_cases() -> dict:
    cases = {}
    for mod in (dedup, discovery, weights, overlap, profile, features, markets, reports, ingest, lists, merge, sound, store):
        for k, v in vars(mod).items():
            if k.endswith("_SQL") and not k.startswith("_") and isinstance(v, str):
                name = k[:-4].lower()
                job = getattr(jobs, f"run_{name}", None)
                if job is not None:
                    cases[name] = (job, v)
    cases["incremental_features"] = (jobs.run_incremental_features, store.UPSERT_FEATURES_SQL)
    cases["streaming_source_summary"] = (jobs.run_streaming_source_summary, dedup.SOURCE_SUMMARY_SQL)
    cases["streaming_duplication_timeline"] = (jobs.run_streaming_duplication_timeline, weights.DUPLICATION_TIMELINE_SQL)
    cases["ad_hoc_sql"] = (jobs.run_ad_hoc_sql, catalog.LIST_ENERGY_SQL)
    return cases

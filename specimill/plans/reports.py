"""Reporting jobs that leave their inputs unchanged and write one Parquet folder per report."""

from __future__ import annotations

from pyspark.sql import DataFrame

from specimill import files
from specimill.operators import (
    comparison,
    duplicates,
    estimates,
    indexing,
    profiles,
    repairs,
    search,
    staged,
    taxonomy,
    validation,
)
from specimill.plans import training
from specimill.sources.stores import ObjectStore, SearchIndex


def audit(
    store: ObjectStore, index: SearchIndex, type_schemas: DataFrame, output_path: str
) -> None:
    """Report region health, invalid row keys, schema violations, dangling links and index drift."""
    files.require_absent(store.spark, output_path)
    modulus = store.modulus
    _write(
        output_path,
        regions=profiles.build_region_report(store, modulus),
        row_keys=repairs.audit_keys(store, modulus),
        violations=validation.find_schema_violations(store, type_schemas),
        links=validation.dangling_links(store, modulus),
        drift=indexing.reconcile(store, index, modulus, index.nested).where(
            "status != 'in_sync'"
        ),
    )


def preview_load(
    pairs: DataFrame, store: ObjectStore, output_path: str, nested: bool = False
) -> None:
    """Report the consistency, load impact, salt distribution and sizes of staged pairs."""
    files.require_absent(store.spark, output_path)
    _write(
        output_path,
        inconsistent=staged.check_consistency(pairs, nested).where(
            "status != 'consistent'"
        ),
        effects=comparison.load_effects(pairs, store, store.modulus),
        salts=profiles.compute_salt_distribution(pairs, [store.modulus]),
        sizes=estimates.size_quantiles(pairs, percents=[50, 90, 99, 100]),
    )


def run_searches(searches: DataFrame, index: SearchIndex, output_path: str) -> None:
    """Run all saved searches and write their results."""
    files.require_absent(index.spark, output_path)
    _write(
        output_path,
        pages=search.field_pages(searches, index),
        facets=search.facet_counts(searches, index),
        free_text=search.rank_free_text_hits(searches, index),
    )


def curate(occurrences: DataFrame, output_path: str) -> None:
    """Write source data quality reports for curators to review before a load."""
    files.require_absent(occurrences.sparkSession, output_path)
    _write(
        output_path,
        duplicates=duplicates.cluster_specimens(occurrences).where("cluster_size > 1"),
        accepted_taxa=taxonomy.resolve_synonym_chains(occurrences),
        kingdoms=training.train_kingdom_classifier(
            occurrences, f"{output_path}/kingdom_model"
        ),
    )


def _write(output_path: str, **reports: DataFrame) -> None:
    for name, report in reports.items():
        report.write.parquet(f"{output_path}/{name}")

"""Fault injection for testing job restart and recovery."""

from __future__ import annotations

from collections.abc import Callable

from lossbook.sources.schemas import Table
from lossbook.sources.warehouse import Manifest, Warehouse


class InjectedFailure(RuntimeError):
    """Raised to simulate a job failure."""


class FaultInjectingWarehouse(Warehouse):
    """A warehouse that fails after writing the target table's data files but before committing them."""

    def __init__(self, warehouse: Warehouse, target_table: Table) -> None:
        super().__init__(warehouse.spark, warehouse.root, warehouse.csv_paths)
        self.compressed_files = warehouse.compressed_files
        self._before = target_table

    def _commit(self, table: Table, manifest: Manifest) -> None:
        if table is self._before:
            raise InjectedFailure(f"Stopped before the change to {table.name}")
        super()._commit(table, manifest)


def run_until_commit(
    warehouse: Warehouse, target_table: Table, job: Callable[[Warehouse], None]
) -> None:
    """Run a job and abort it just before it commits to the target table. Raise if it never reaches that commit."""
    try:
        job(FaultInjectingWarehouse(warehouse, target_table))
    except InjectedFailure:
        return
    raise RuntimeError(
        f"The drill proved nothing: the job ended without writing {target_table.name}"
    )

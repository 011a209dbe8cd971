"""Maintain the period summary (outline) of a bars table so that small batches can skip earlier partitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmart.operators.outlines import summarize_periods
from barmart.sources.warehouse import Transaction
from barmart.tables import Table


def catch_up_outline(changes: Transaction, bars: Table) -> DataFrame:
    """Update the summary for the periods of `bars` written since the last call, and return the full summary."""
    table_name = f"{bars.name}_outline"
    changed_periods = changes.periods_changed_since(changes.notes.get(table_name))
    summary = summarize_periods(changes.read(bars, changed_periods), changes.period())
    table = Table.like(table_name, summary)
    if changed_periods:
        summary = summary.unionByName(
            changes.read(table).filter(~F.col("period").isin(list(changed_periods)))
        )
    if changed_periods != set():
        changes.replace(table, summary)
        changes.notes[table_name] = changes.state_of(bars)
    return changes.read(table)

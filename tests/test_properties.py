"""Properties of the cell operators over the stored tables: idempotent writes, clears that leave
nothing to read, tiles that never share a cell."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rosterflow.operators import lineups, patch
from rosterflow.sources import cells as cellsrc
from rosterflow.sources import tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_applying_the_write_queue_twice_equals_applying_it_once(spark, folder):
    cells = tables.sheet_cells(spark, folder)
    blocks = tables.cell_writes(spark, folder)
    layouts = tables.sheet_layouts(spark, folder)
    once = patch.apply_block_writes(cells, blocks, layouts)
    twice = patch.apply_block_writes(once, blocks, layouts)
    assert _rows(twice) == _rows(once)


@pytest.mark.parametrize("region", ["standings", "lineups", "header", "train"])
def test_a_cleared_region_reads_back_empty(spark, folder, region):
    layouts = tables.sheet_layouts(spark, folder)
    cleared = patch.range_clear(tables.sheet_cells(spark, folder), layouts, region)
    assert cellsrc.range_read(cleared, layouts, region).count() == 0


def test_clearing_keeps_every_cell_outside_the_region(spark, folder):
    layouts = tables.sheet_layouts(spark, folder)
    cells = tables.sheet_cells(spark, folder)
    cleared = patch.range_clear(cells, layouts, "standings")
    inside = cellsrc.cells_in_region(cells, layouts, "standings").select(*patch.CELL_COLUMNS)
    assert _rows(cleared.unionByName(inside)) == _rows(cells)


def test_tiles_never_share_a_cell(spark, folder):
    slots = tables.lineup_slots(spark, folder, tracked_only=True)
    tile = lineups.lineup_tile(slots, tables.sheet_layouts(spark, folder))
    dup = tile.groupBy(*patch.CELL_KEY).count().where(F.col("count") > 1)
    assert dup.count() == 0
    assert tile.count() > 0

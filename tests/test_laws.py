"""Queries without an exact SQL statement, checked by brute force, round trips or error bounds."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import functions as F

from skytiles.jobs import alternatives, grids, lines, splitting, writes
from skytiles.jobs.grids import grid_ctes
from skytiles.sources.tables import DETECTIONS, read_table


def test_approx_objects_within_five_percent(spark, sf001):
    exact = {r.block_id: r.n_objects for r in grids.objects_per_block(spark, sf001).collect()}
    approx = {r.block_id: r.est_objects for r in grids.approx_objects_per_block(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for b, n in approx.items():
        assert abs(n - exact[b]) <= 0.05 * exact[b]


def test_sample_counts_within_bound(spark, sf001):
    exact = {r.block_id: r.n_rows for r in grids.block_counts(spark, sf001).collect()}
    est = {r.block_id: r.est_rows for r in grids.sample_block_counts(spark, sf001).collect()}
    for b, n in exact.items():
        bound = 5 * math.sqrt(100 * n) + 500
        assert abs(est.get(b, 0.0) - n) <= bound
    assert set(est) <= set(exact)


def test_quantile_grid_is_balanced(spark, sf001):
    rows = alternatives.quantile_grid(spark, sf001).collect()
    n = read_table(spark, sf001, DETECTIONS).count()
    assert len(rows) == 40 and sum(r.n_rows for r in rows) == n
    assert all(abs(r.n_rows - n / 40) <= 0.03 * n for r in rows)


def test_kmeans_assigns_nearest_centre(spark, sf0001):
    out = alternatives.kmeans_blocks(spark, sf0001, k=8).collect()
    centres = {r.block_id: (r.centre_ra, r.centre_decl) for r in out}
    assert len(centres) <= 8

    def vec(ra, d):
        r, d = math.radians(ra), math.radians(d)
        return (math.cos(d) * math.cos(r), math.cos(d) * math.sin(r), math.sin(d))

    cv = {b: vec(*c) for b, c in centres.items()}
    for r in out:
        v = vec(r.ra, r.decl)
        dist = {b: sum((a - c) ** 2 for a, c in zip(v, w)) for b, w in cv.items()}
        assert dist[r.block_id] <= min(dist.values()) + 1e-12


def _brute_counts(points, blocks, mx, my):
    return {b: sum(1 for x, y in points if x0 - mx <= x <= x1 + mx and y0 - my <= y <= y1 + my)
            for b, (x0, x1, y0, y1) in blocks.items()}


def test_split_until_balanced_recount_and_flags(spark, sf001):
    cap = 40
    result = splitting.split_until_balanced(spark, sf001, cap=cap).collect()
    xy, grid = grids.detection_grid(spark, sf001, "legacy", 0.05)
    pts = [(r.x, r.y) for r in xy.select("x", "y").where("x is not null and y is not null").collect()]
    blocks = {k: (r.x_lo, r.x_hi, r.y_lo, r.y_hi) for k, r in enumerate(result)}
    brute = _brute_counts(pts, blocks, grid.margin_x, grid.margin_y)
    for k, r in enumerate(result):
        assert r.n_rows == brute[k]
        assert r.over_cap == (r.n_rows > cap)
        if r.over_cap:
            assert (r.x_hi - r.x_lo) / math.ceil(r.n_rows / cap) < grid.margin_x
    assert any(r.x_hi - r.x_lo < grid.x.width for r in result)


def test_partition_balanced_restores_and_primaries_hold_rows(spark, sf001, out_dir):
    rows = writes.partition_balanced(spark, sf001, out_dir, cap=40).collect()
    det = read_table(spark, sf001, DETECTIONS)
    primaries = [r for r in rows if r.is_primary]
    assert len(primaries) == det.count()
    pos = {}
    for r in det.select("sourceId", "ra", "decl").collect():
        pos[r.sourceId] = (r.ra, r.decl)
    xy = {r.sourceId: (r.x, r.y) for r in grids.to_legacy_frame(spark, sf001).collect()}
    for r in primaries:
        x, y = xy[r.sourceId]
        assert r.x_lo <= x <= r.x_hi and r.y_lo <= y <= r.y_hi


def test_partition_by_size_matches_brute_force(spark, sf001):
    shape = lines.size_grid(spark, sf001).first()
    got = sorted(tuple(r) for r in writes.partition_by_size(spark, sf001).collect())
    con = duckdb.connect()
    con.execute(f"CREATE VIEW detection_lines AS SELECT * FROM '{os.path.join(sf001, 'detection_lines')}.parquet'")
    src = f"WITH {lines.lines_ctes()} SELECT value, ra, decl FROM valid"
    sql = (f"WITH {grid_ctes('equatorial', cols='value', source=src, n_cols=shape.grid_cols, n_rows=shape.grid_rows)} "
           "SELECT value, block_id, is_primary FROM copies")
    want = sorted(tuple(r) for r in con.execute(sql).fetchall())
    assert got == want


def test_colocate_one_partition_per_block(spark, sf001):
    rows = writes.colocate_blocks(spark, sf001).collect()
    parts: dict[int, set[int]] = {}
    for r in rows:
        parts.setdefault(r.block_id, set()).add(r.part)
    assert all(len(p) == 1 for p in parts.values())
    assert len({next(iter(p)) for p in parts.values()}) == len(parts)
    want = sorted(tuple(r) for r in grids.assign_overlap_job(spark, sf001).collect())
    assert sorted((r.sourceId, r.block_id, r.is_primary) for r in rows) == want


def test_box_search_reads_only_touched_blocks(spark, sf001, out_dir):
    box = dict(ra_ranges=((358.5, 360.0, False), (0.0, 0.5, True)), decl_range=(1.0, 3.0))
    result = writes.box_search(spark, sf001, out_dir=out_dir, **box)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [block_id#" in plan and " IN (" in plan
    got = sorted(tuple(r) for r in result.collect())
    det = read_table(spark, sf001, DETECTIONS)
    want = sorted(tuple(r) for r in det.where(
        F.col("decl").between(1.0, 3.0) & (((F.col("ra") >= 358.5) & (F.col("ra") < 360)) | (F.col("ra") <= 0.5)))
        .select("sourceId", "ra", "decl").collect())
    assert got == want and len(got) > 0


def test_split_history_agrees_with_final_layout(spark, sf001):
    cap = 40
    history = splitting.split_history(spark, sf001, cap=cap).orderBy("round").collect()
    final = splitting.split_until_balanced(spark, sf001, cap=cap).collect()
    assert history[0].round == 0 and history[0].n_cut == 0
    assert [h.round for h in history] == list(range(len(history)))
    last = history[-1]
    assert last.rows_stored == sum(r.n_rows for r in final)
    assert last.max_rows == max(r.n_rows for r in final)
    assert last.n_over_cap == sum(r.over_cap for r in final)
    assert all(h.n_cut > 0 for h in history[1:])


def test_block_neighbour_pairs_miss_only_seam_pairs(spark, sf001):
    from skytiles.jobs import search
    local = {(r.source_a, r.source_b): r.block_id for r in search.block_neighbour_pairs(spark, sf001).collect()}
    everything = {(r.source_a, r.source_b) for r in search.neighbour_pairs(spark, sf001).collect()}
    assert set(local) <= everything and len(local) == len(set(local))
    ra = {r.sourceId: r.ra for r in read_table(spark, sf001, DETECTIONS).select("sourceId", "ra").collect()}
    for a, b in everything - set(local):
        assert abs(ra[a] - ra[b]) > 180


def test_crossmatch_layouts_differs_only_beyond_margins(spark, sf001):
    """Block-local matches equal the global ones unless the global match lies outside the block's reach."""
    from skytiles.jobs import search
    from skytiles.sources.tables import OBJECTS
    local = {r.sourceId: (r.match_id, r.sep_arcsec) for r in search.crossmatch_layouts(spark, sf001).collect()}
    everywhere = {r.sourceId: (r.match_id, r.sep_arcsec) for r in search.crossmatch_detections(spark, sf001).collect()}
    assert set(local) == set(everywhere)
    assert sum(m is not None for m, _ in local.values()) > 0
    det = {r.sourceId: (r.ra, r.decl) for r in read_table(spark, sf001, DETECTIONS).select("sourceId", "ra", "decl")
           .collect()}
    obj = {r.objectId: (r.ra_PS, r.decl_PS) for r in read_table(spark, sf001, OBJECTS)
           .select("objectId", "ra_PS", "decl_PS").collect()}
    ras = [p[0] for p in det.values() if p[0] is not None and not math.isnan(p[0])]
    decls = [p[1] for p in det.values() if p[1] is not None and not math.isnan(p[1])]
    mx, my = 0.05 * (max(ras) - min(ras)) / 4, 0.05 * (max(decls) - min(decls)) / 10
    for sid, (m, sep) in local.items():
        gm, gsep = everywhere[sid]
        if m is not None:
            assert gm is not None and gsep <= sep + 1e-9
        if (m, sep) != (gm, gsep):
            o_ra, o_dec = obj[gm]
            beyond = (o_ra < min(ras) - mx or o_ra > max(ras) + mx or o_dec < min(decls) - my
                      or o_dec > max(decls) + my)
            assert abs(det[sid][0] - o_ra) > 180 or beyond


def test_search_box_on_a_layout_with_margins(spark, sf001, out_dir):
    from skytiles.plans.partition import OVERLAP, open_layout, partition_catalog, search_box
    from skytiles.plans.versions import commit, new_run
    run = new_run(out_dir)
    partition_catalog(read_table(spark, sf001, DETECTIONS), OVERLAP, run)
    commit(spark, run)
    data, manifest = open_layout(spark, out_dir)
    box = (((358.5, 360.0, False), (0.0, 0.5, True)), (1.0, 3.0))
    got = sorted((r.sourceId, r.ra, r.decl) for r in search_box(spark, data, manifest, *box).collect())
    det = read_table(spark, sf001, DETECTIONS)
    want = sorted(tuple(r) for r in det.where(
        F.col("decl").between(1.0, 3.0) & (((F.col("ra") >= 358.5) & (F.col("ra") < 360)) | (F.col("ra") <= 0.5)))
        .select("sourceId", "ra", "decl").collect())
    assert got == want

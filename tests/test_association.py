"""New detections and their objects against brute force."""

from __future__ import annotations

from skytiles.jobs.ingest import ingest_detection_files
from skytiles.jobs.objects import associate_new_detections
from skytiles.plans.versions import latest_run
from skytiles.sources.schemas import OBJECT_COLUMNS, SOURCE
from skytiles.sources.tables import DETECTIONS, OBJECTS, read_table
from test_neighbours import _sep
from test_objects import ARCSEC, _groups


def test_every_new_detection_gets_one_object(spark, sf001, out_dir):
    new = {r.sourceId: (r.ra, r.decl) for r in ingest_detection_files(spark, sf001).select("sourceId", "ra", "decl").collect()}
    objects = {r.objectId: (r.ra_PS, r.decl_PS) for r in read_table(spark, sf001, OBJECTS).select("objectId", "ra_PS", "decl_PS").collect()}
    found = {r.sourceId: (r.match_id, r.first_source) for r in associate_new_detections(spark, sf001, out_dir).collect()}
    expected = {}
    for key, spot in new.items():
        near = [(_sep(spot, o), i) for i, o in objects.items() if abs(spot[1] - o[1]) <= 2 * ARCSEC]
        near = [n for n in near if n[0] <= ARCSEC]
        expected[key] = min(near)[1] if near else None
    first = _groups({k: new[k] for k, match in expected.items() if match is None}, ARCSEC)
    assert found == {k: (match, first.get(k)) for k, match in expected.items()}

    run = latest_run(spark, out_dir)
    added, stored = spark.read.parquet(f"{run}/objects"), spark.read.parquet(f"{run}/detections")
    assert added.columns == [c for c, _ in OBJECT_COLUMNS] and stored.columns == [c for c, _ in SOURCE.columns]
    ids = {r.objectId: (r.ra_PS, r.decl_PS, r.htmId20) for r in added.select("objectId", "ra_PS", "decl_PS", "htmId20").collect()}
    assert len(ids) == len(set(first.values())) and not ids.keys() & objects.keys() and all(None not in v for v in ids.values())
    of_group = {}
    for r in stored.select("sourceId", "objectId", "raObject").collect():
        match, group = found[r.sourceId]
        assert r.objectId == match if match is not None else of_group.setdefault(group, r.objectId) == r.objectId and r.objectId in ids
        assert r.raObject == (objects | ids)[r.objectId][0]
    assert stored.count() == len(new)
    assert associate_new_detections(spark, sf001, out_dir).count() == 0, "a rerun adds nothing"
    assert not read_table(spark, sf001, DETECTIONS).join(stored, "sourceId").count()

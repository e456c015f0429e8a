"""Imports of exports in the database's own names. All rows, people and faults are made up for the tests."""

import datetime as dt
import json

import pytest

from roomwise.plans import jobs
from roomwise.sources import SchemaMismatch, exports, load_tables

NOW = dt.datetime(2025, 12, 20)
ROWS = {
    "facultad": ("id_facultad int, nombre string", [(1, "Eng"), (1, "Eng"), (2, None), (3, "x" * 121)]),
    "edificio": (
        "nombre_edificio string, direccion string, departamento string",
        [("North", "1 North St", "N"), ("Bare", None, "N")],
    ),
    "programa_academico": (
        "nombre_programa string, id_facultad int, tipo string",
        [("CS", 1, "grado"), ("MBA", 2, "posgrado"), ("Odd", 1, "degree")],
    ),
    "participante": (
        "ci string, nombre string, apellido string, email string, tipo_participante string, es_admin int",
        [
            ("1.000.000-1", "Second", "Entry", "second@example.org", "docente", 0),
            ("10000001", "Ana", "Uno", "ana@example.org", None, None),
            ("2.000.000-2", "Bea", "Dos", "bea@example.org", "posgrado", 1),
            ("20000003", "Late", "Taker", "BEA@example.org", "estudiante", 0),
            ("30000000", "Ciro", None, "ciro@example.org", "estudiante", 0),
        ],
    ),
    "sala": (
        "nombre_sala string, edificio string, capacidad string, tipo_sala string",
        [("A", "North", "4", "libre"), ("B", "North", "0", "libre"), ("C", "North", "four", "libre"), ("D", "Bare", "2", "docente")],
    ),
    "turno": (
        "id_turno int, hora_inicio string, hora_fin string",
        [(1, "08:00:00", "09:00:00"), (2, "10:00:00", "09:00:00")],
    ),
    "participante_programa_academico": (
        "ci_participante string, nombre_programa string, rol string",
        [("10000001", "CS", "alumno"), ("1.000.000-1", "CS", "alumno"), ("20000003", "CS", "docente"), ("10000001", "MBA", "alumno")],
    ),
    "reserva": (
        "id_reserva long, nombre_sala string, edificio string, fecha string, id_turno int, estado string",
        [
            (5, "A", "North", "2025-03-01", 1, "finalizada"),
            (4, "A", "North", "2025-03-01", 1, None),
            (6, "B", "North", "2025-03-01", 1, "activa"),
            (7, "A", "North", "2025-03-32", 1, "activa"),
            (8, "A", "North", "2025-03-02", 2, "activa"),
        ],
    ),
    "reserva_participante": (
        "ci_participante string, id_reserva long, fecha_solicitud_reserva string, asistencia int",
        [("10000001", 4, None, None), ("1.000.000-1", 4, None, None), ("10000001", 5, "2025-02-01 10:00:00", 1), (None, 4, None, 0)],
    ),
    "sancion_participante": (
        "ci_participante string, fecha_inicio string, fecha_fin string",
        [("2.000.000-2", "2025-01-01", "2025-03-01"), ("20000002", "2025-01-01", "2025-02-01"), ("20000002", "2025-02-02", "2025-02-02")],
    ),
}
OUTCOMES = {
    "faculty": {"loaded": 1, "repeated": 1, "invalid": 2},
    "building": {"loaded": 1, "invalid": 1},
    "program": {"loaded": 1, "orphan": 1, "invalid": 1},
    "participant": {"loaded": 2, "repeated": 2, "invalid": 1},
    "room": {"loaded": 1, "invalid": 2, "orphan": 1},
    "slot": {"loaded": 1, "invalid": 1},
    "enrollment": {"loaded": 2, "orphan": 2},
    "booking": {"loaded": 1, "repeated": 1, "orphan": 2, "invalid": 1},
    "booking_member": {"loaded": 1, "repeated": 1, "orphan": 1, "invalid": 1},
    "sanction": {"loaded": 1, "repeated": 1, "invalid": 1},
}


@pytest.fixture(scope="module")
def frames(spark):
    return {name: spark.createDataFrame(rows, kinds) for name, (kinds, rows) in ROWS.items()}


@pytest.fixture(scope="module")
def imported(spark, frames, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("import") / "snapshot")
    found = {}
    for table, outcome, rows in jobs.import_exports(spark, frames, NOW, target).collect():
        found.setdefault(table, {})[outcome] = rows
    return found, target


def test_outcomes(imported):
    assert imported[0] == OUTCOMES


def test_nothing_loaded_breaks_a_constraint(spark, imported):
    assert jobs.check_constraints(spark, imported[1]).collect() == []


def test_loaded_rows(spark, imported):
    t = load_tables(spark, imported[1])
    people = {tuple(r) for r in t.participant.collect()}
    assert people == {
        ("10000001", "Ana", "Uno", "ana@example.org", "student", False),
        ("20000002", "Bea", "Dos", "bea@example.org", "postgrad", True),
    }
    assert [tuple(r) for r in t.booking.collect()] == [(4, "A", "North", dt.date(2025, 3, 1), 1, "active")]
    assert [tuple(r) for r in t.booking_member.collect()] == [("10000001", 4, NOW, False)]
    assert sorted(r.enrollment_id for r in t.enrollment.collect()) == [1, 2]


def test_quarantine_keeps_rows_and_reasons(spark, imported):
    rows = spark.read.parquet(f"{imported[1]}/quarantine").collect()
    found = {(r.table_name, r.outcome, r.reason) for r in rows}
    assert {
        ("room", "invalid", "unreadable:capacity"),
        ("room", "invalid", "check:capacity"),
        ("room", "orphan", "foreign_key:building"),
        ("program", "invalid", "unreadable:level"),
        ("booking", "invalid", "unreadable:day"),
        ("booking", "orphan", "foreign_key:room,building"),
        ("booking", "orphan", "foreign_key:slot_id"),
        ("faculty", "invalid", "length:faculty"),
        ("booking_member", "invalid", "not_null:person_id"),
    } <= found
    day = next(json.loads(r.row) for r in rows if r.reason == "unreadable:day")
    assert (day["booking_id"], day["day"], day["status"]) == (7, "2025-03-32", "activa")


def test_exports_without_type_and_admin_columns(spark, frames, tmp_path):
    old = frames | {"participante": frames["participante"].drop("tipo_participante", "es_admin")}
    jobs.import_exports(spark, old, NOW, str(tmp_path / "old"))
    people = load_tables(spark, str(tmp_path / "old")).participant
    assert {(r.person_type, r.is_admin) for r in people.collect()} == {("student", False)}


def test_missing_column_publishes_nothing(spark, frames, tmp_path):
    broken = frames | {"sancion_participante": frames["sancion_participante"].drop("fecha_fin")}
    with pytest.raises(SchemaMismatch, match="fecha_fin"):
        jobs.import_exports(spark, broken, NOW, str(tmp_path / "none"))
    assert not (tmp_path / "none").exists()


def test_csv_exports_are_read_as_text(spark, frames, tmp_path):
    for name, df in frames.items():
        df.coalesce(1).write.option("header", True).csv(str(tmp_path / f"{name}.csv"))
    read = exports.read_exports(spark, str(tmp_path), "csv")
    found = {}
    for table, outcome, rows in jobs.import_exports(spark, read, NOW).collect():
        found.setdefault(table, {})[outcome] = rows
    assert found == OUTCOMES


def test_every_file_of_a_table_is_checked(spark, tmp_path):
    from builders import tables

    for name, df in tables(spark, building=[("North", "1 North St", "N")]).items():
        df.coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert jobs.load_tables(spark, str(tmp_path)).count() == 12
    later = spark.createDataFrame([("South", "2 South St")], "building string, address string")
    later.coalesce(1).write.mode("append").parquet(str(tmp_path / "building.parquet"))
    with pytest.raises(SchemaMismatch, match="building"):
        jobs.load_tables(spark, str(tmp_path), target=str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_old_participants_evolve(spark, tmp_path):
    old = spark.createDataFrame([("10000001", "Ana", "Uno", "ana@example.org")], "person_id string, first_name string, last_name string, email string")
    old.write.parquet(str(tmp_path / "participant.parquet"))
    found = jobs.evolve_participants(spark, str(tmp_path), admin_ids=["10000001"]).collect()
    assert [tuple(r) for r in found] == [("10000001", "Ana", "Uno", "ana@example.org", "student", True)]

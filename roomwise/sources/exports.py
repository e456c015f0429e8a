"""Exports of the booking database in its own table, column and label names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomwise.model import schema_of
from roomwise.sources.tables import SchemaMismatch, open_table

# Our table: its name in the database.
TABLES = {
    "faculty": "facultad",
    "building": "edificio",
    "program": "programa_academico",
    "participant": "participante",
    "room": "sala",
    "slot": "turno",
    "enrollment": "participante_programa_academico",
    "booking": "reserva",
    "booking_member": "reserva_participante",
    "sanction": "sancion_participante",
}

# Our columns: their names in the database.
COLUMNS = {
    "faculty": {"faculty_id": "id_facultad", "faculty": "nombre"},
    "building": {"building": "nombre_edificio", "address": "direccion", "department": "departamento"},
    "program": {"program": "nombre_programa", "faculty_id": "id_facultad", "level": "tipo"},
    "participant": {
        "person_id": "ci",
        "first_name": "nombre",
        "last_name": "apellido",
        "email": "email",
        "person_type": "tipo_participante",
        "is_admin": "es_admin",
    },
    "room": {"room": "nombre_sala", "building": "edificio", "capacity": "capacidad", "room_type": "tipo_sala"},
    "slot": {"slot_id": "id_turno", "start_time": "hora_inicio", "end_time": "hora_fin"},
    "enrollment": {
        "enrollment_id": "id_alumno_programa",
        "person_id": "ci_participante",
        "program": "nombre_programa",
        "role": "rol",
    },
    "booking": {
        "booking_id": "id_reserva",
        "room": "nombre_sala",
        "building": "edificio",
        "day": "fecha",
        "slot_id": "id_turno",
        "status": "estado",
    },
    "booking_member": {
        "person_id": "ci_participante",
        "booking_id": "id_reserva",
        "requested_at": "fecha_solicitud_reserva",
        "attended": "asistencia",
    },
    "sanction": {"person_id": "ci_participante", "start_date": "fecha_inicio", "end_date": "fecha_fin"},
}

# Columns that older exports lack, or that a table dump may leave out.
OPTIONAL = {"participant": ("person_type", "is_admin"), "enrollment": ("enrollment_id",)}

# Labels of the database: ours.
LABELS = {
    ("program", "level"): {"grado": "degree", "posgrado": "postgrad"},
    ("participant", "person_type"): {"estudiante": "student", "docente": "teacher", "posgrado": "postgrad"},
    ("room", "room_type"): {"libre": "open", "posgrado": "postgrad", "docente": "teacher"},
    ("enrollment", "role"): {"alumno": "student", "docente": "teacher"},
    ("booking", "status"): {
        "activa": "active",
        "cancelada": "cancelled",
        "sin_asistencia": "no_show",
        "finalizada": "completed",
    },
}


def read_exports(spark: SparkSession, folder: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The database's ten tables by their own names, with the values as exported.

    CSV and JSON values are read as text, so that those that cannot be read are found row by row.
    """
    reader = spark.read
    if fmt == "csv":
        reader = reader.option("header", True).option("multiLine", True).option("escape", '"')
    elif fmt == "json":
        reader = reader.option("primitivesAsString", True)
    return {name: open_table(reader, folder, name, fmt) for name in TABLES.values()}


def own_names(exports: Mapping[str, DataFrame], table: str) -> DataFrame:
    """One exported table under our column names; optional columns that it lacks are null."""
    df = exports[TABLES[table]]
    names = {theirs.lower(): theirs for theirs in df.columns}
    missing = [c for ours, c in COLUMNS[table].items() if c not in names and ours not in OPTIONAL.get(table, ())]
    if missing:
        raise SchemaMismatch(f"{TABLES[table]}: no column {', '.join(missing)}")
    return df.select(
        *[
            (F.col(f"`{names[c]}`") if c in names else F.lit(None).cast("string")).alias(ours)
            for ours, c in COLUMNS[table].items()
        ]
    )


def readable(table: str, column: str, value: Column) -> Column:
    """An exported value as our type or label; null where it cannot be read as such."""
    kind = schema_of(table)[column].dataType
    labels = LABELS.get((table, column))
    if not labels:
        return value.try_cast(kind)
    own = F.lit(None).cast("string")
    for theirs, ours in labels.items():
        own = F.when(value == theirs, F.lit(ours)).otherwise(own)
    return own

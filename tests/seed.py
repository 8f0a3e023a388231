"""A made-up builder of bridges, libraries and garages, small enough to work
out every answer by hand.  Written as raw tables (text dates) to a new folder."""

from __future__ import annotations

import datetime as dt
import tempfile

from worksite.sources.schemas import RAW_SCHEMAS

T0 = dt.datetime(2023, 1, 9, 7, 30, 0)

SEED = {
    "projects": [(40, "Mill bridge", "Weir", "2023-02-01", "2023-05-31"),
                 (50, "Library annex", "Square", "2023-04-03", "2023-09-29"),
                 (60, "Bus garage", "Depot road", "2023-10-02", "2023-12-15")],
    "subprojects": [(401, "piling", "2023-02-01", "2023-03-10", 40, None),
                    (402, "deck", "2023-03-06", "2023-04-28", 40, [401]),
                    (403, "railings", "2023-04-24", "2023-05-12", 40, [402, 401]),
                    (501, "foundations", "2023-04-03", "2023-05-19", 50, None),
                    (502, "glass front", "2023-06-05", "2023-07-14", 50, [501]),
                    (601, "paving", "2023-10-02", "2023-11-10", 60, [])],
    "employees": [("P10", "Ruiz Rosa", ["crane operator", "welder"]), ("P11", "Sato Sen", ["welder"]),
                  ("P12", "Tamm Toomas", ["glazier"]), ("P13", "Udo Uma", ["glazier", "mason"]),
                  ("P14", "Vik Vera", ["mason"]), ("P15", "Wren Will", None)],
    "professions": [("crane operator",), ("welder",), ("glazier",), ("mason",), ("surveyor",)],
    "profession_requirements": [(401, "welder", 1), (402, "welder", 2), (402, "crane operator", 1),
                                (502, "glazier", 2), (601, "mason", 1)],
    "employee_reservations": [(401, "welder", "P10"), (402, "welder", "P11"), (501, "mason", "P14"),
                              (502, "glazier", "P12")],
    "absences": [("P12", "P13", "2023-06-19", "2023-06-30", T0), ("P14", None, "2023-05-01", None, T0),
                 ("P11", None, "2023-08-07", "2023-08-11", T0)],
    "machine_models": [("CR-2", "crane", "Lift & Co", 40, 12), ("WS-9", "welding set", "Arcus", 2, 7),
                       ("PV-1", "paver", "Stratum", 9, 15)],
    "machine_items": [(71, "CR-2"), (72, "CR-2"), (81, "WS-9"), (82, "WS-9"), (83, "WS-9"), (91, "PV-1")],
    "machine_requirements": [(901, 402, "CR-2", 1, "2023-03-06", "2023-04-28"),
                             (902, 401, "WS-9", 2, "2023-02-06", "2023-03-3"),
                             (903, 601, "PV-1", 1, "2023-10-02", "2023-10-20")],
    "machine_reservations": [(71, 901), (82, 902), (83, 902), (91, 903)],
    "machine_outages": [(72, "2023-4-1", "2023-04-14", T0), (91, "2023-10-16", None, T0)],
}


def write_seed(spark, changes: dict[str, list] | None = None) -> str:
    """Write the seed (with ``changes`` replacing whole tables) to a new folder."""
    folder = tempfile.mkdtemp(prefix="worksite-seed-")
    for name, rows in {**SEED, **(changes or {})}.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(
            f"{folder}/{name}.parquet")
    return folder

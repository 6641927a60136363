"""Synthetic tables that cover the edge cases the schemas allow.

Keys are skewed so that a third of the rows share one, values have low cardinality to produce many
ties, and every nullable column has nulls. The corrupted file contents are invented for these tests.
"""

import random
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cuvee.wine import FILE_MEASUREMENTS, MEASUREMENTS
from tests.support import INF, NAN

REGISTRY_TABLES = ("registered_models", "model_versions", "model_trees")
HEADER = [name.replace("_", " ") for name in (*FILE_MEASUREMENTS, "quality")]

EDGE_CASE_FIELDS = (
    *("", "NA", "NaN", " NA ", '"7"', ' " 6.5 " ', "+7.", ".5", "-0", "1e2", "7E-1"),
    *(
        "7d",
        "0x1p3",
        "Infinity",
        "nan",
        "1,5",
        "<0.1",
        "\t7",
        "٧",
        "1e",
        ".",
        "7\r7",
        "9" * 19,
    ),
)
EDGE_CASE_SETTINGS = (
    "0",
    "-1",
    "1e999",
    "1e308",
    "1e-300",
    " 5",
    "5\n",
    "7d",
    "NaN",
    "",
    None,
    "100",
)


class EdgeCaseTableGenerator:
    def __init__(self, registry_dir: Path, seed: int):
        self.random = random.Random(seed)
        versions = pq.read_table(registry_dir / "model_versions.parquet")
        models = pq.read_table(registry_dir / "registered_models.parquet").to_pylist()
        self.version_ids = sorted(versions["version_id"].to_pylist())
        self.contests = [
            (model["champion_id"], model["challenger_id"])
            for model in models
            if model["champion_id"] and model["challenger_id"]
        ]

    def pick(self, *values):
        return self.random.choice(values)

    def rarely(self, edge_cases, default, chance: float = 0.04):
        return self.pick(*edge_cases) if self.random.random() < chance else default

    def hot(self, n_keys: int) -> int:
        return self.rarely([1], self.random.randrange(n_keys), chance=1 / 3)

    def moment(self) -> datetime:
        days = self.pick(0, 6, 7, 30, 37, 41, 42, 63, 64, 80)
        return datetime(2025, 3, 3) + timedelta(
            days, microseconds=self.pick(-1, 0, 0, 1)
        )

    def measurements(self) -> dict:
        typical_values = (7.0, 0.3, 0.3, 5.0, 0.05, 30.0, 120.0, 0.995, 3.2, 0.5, 10.5)
        edge_cases = (None, NAN, INF, -INF, 0.0, -0.0, 1e12)
        values = {
            name: self.rarely(edge_cases, value * self.random.randint(6, 14) / 10)
            for name, value in zip(MEASUREMENTS, typical_values)
        }
        return {**values, "density": self.rarely([None], 0.995)}

    def file_text(self, n_lines: int) -> str:
        header = self.random.sample(HEADER, len(HEADER))
        header = self.rarely(
            [
                header[1:],
                [*header, "Tank No", ""],
                [*header, "ALCOHOL"],
                [*header, "Étage", "étage"],
                [*header, "citric_acid"],
                [name.lower() for name in header],
            ],
            header,
            chance=0.5,
        )
        lines = [
            ";".join(self.pick("{}", '"{}"', ' "{}" ').format(name) for name in header)
        ]
        for _ in range(n_lines):
            line = ";".join(
                self.rarely(EDGE_CASE_FIELDS, self.pick("5", "7", "8.25"))
                for _ in header
            )
            lines.append(
                self.rarely(["", " ", line[:9], f"{line};", *lines[-1:]], line, 0.2)
            )
        text = "".join(line + self.pick("\n", "\r\n") for line in lines)
        return self.pick("", "\n\r\n") + self.pick(text, text.rstrip("\r\n"))

    def wine_files(self) -> list[dict]:
        texts = [
            "",
            "\r\n\n",
            *(self.file_text(self.pick(0, 1, 25)) for _ in range(28)),
        ]
        long_file = "\n".join(
            [";".join(HEADER), *(";".join([str(n)] * 12) for n in range(4100))]
        )
        return [
            {
                "file_id": file_id,
                "file_name": self.pick("_same.csv", "../up.csv"),
                "colour": self.pick("red", "white"),
                "delivered_at": self.moment(),
                "file_text": text,
            }
            for file_id, text in enumerate([*texts, texts[-1], long_file], start=-3)
        ]

    def wine_samples(self) -> list[dict]:
        return [
            {
                "sample_id": sample_id,
                "winery_id": self.rarely([None], self.hot(9)),
                **self.measurements(),
                "is_red": self.pick(0, 1),
                "quality": self.pick(None, 3, 5, 6, 6, 7, 9),
            }
            for sample_id in [-(2**63), *range(-20, 580), 2**63 - 1]
        ]

    def with_copies(self, rows: list[dict]) -> list[dict]:
        duplicates = [rows[self.hot(len(rows))] for _ in rows]
        return self.random.sample(rows + duplicates, 2 * len(rows))

    def wine_arrivals(self) -> list[dict]:
        reports = [
            {
                "arrival_id": arrival_id,
                "sample_id": (self.hot(150) - 9) * 2**16,
                "winery_id": self.rarely([None], self.hot(5)),
                "measured_at": self.rarely([None], self.moment(), 0.2),
                "received_at": self.moment(),
                **self.measurements(),
                "is_red": self.pick(None, 0, 1),
                "note": self.pick(None, "", 'two\nlines; "quoted"'),
            }
            for arrival_id in range(400)
        ]
        return self.with_copies(reports)

    def tastings(self) -> list[dict]:
        grades = [
            {
                "tasting_id": tasting_id,
                "sample_id": self.rarely([None], (self.hot(170) - 9) * 2**16),
                "tasted_at": self.moment(),
                "quality": self.pick(None, 5, 6, 7, 8),
            }
            for tasting_id in range(300)
        ]
        return self.with_copies(grades)

    def scored_rows(self) -> list[dict]:
        keys = {
            (self.pick(*self.version_ids), self.random.randrange(9)) for _ in range(150)
        }
        for row_id in range(900):
            keys |= {
                (version, row_id)
                for version in self.contests[self.hot(len(self.contests))]
            }
        edge_cases = (None, NAN, INF, -INF, -0.0, 0.0, 1.0, -3.0, 1e-300)
        scores = [
            {
                "version_id": version_id,
                "row_id": row_id,
                "winery_id": self.rarely([None], self.hot(4) - 2),
                "lab": self.pick(None, "", "lab", "Lab", "lab ", "café", "café"),
                "is_red": self.pick(None, 0, 0, 1, 1, 2),
                "label": self.rarely([None, 2, 0], int(row_id % 3 == 0)),
                "prediction": self.rarely(
                    edge_cases, self.pick(0.3, 0.5, 0.7, self.random.random())
                ),
                "scored_at": self.moment(),
            }
            for version_id, row_id in sorted(keys)
        ]
        return self.with_copies(scores)

    def training_runs(self) -> list[dict]:
        run_ids = [f"{self.random.getrandbits(128):032x}" for _ in range(500)]
        names = (
            "max_depth",
            "learning_rate",
            "reg_alpha",
            "reg_lambda",
            "min_child_weight",
            "x",
        )

        def build_run(run_id: str) -> dict:
            params = {
                n: self.rarely(EDGE_CASE_SETTINGS, self.pick("0.1", "23"), 0.5)
                for n in names
            }
            metrics = {
                "auc": self.rarely([None, NAN, INF], self.pick(0.7, 0.8, 0.9), 0.2)
            }
            return {
                "run_id": run_id,
                "parent_run_id": self.rarely([None], run_ids[self.hot(90)], 0.3),
                "experiment_id": self.hot(40),
                "run_name": self.pick(
                    None, "", "untuned_random_forest", "Untuned_random_forest"
                ),
                "run_status": self.pick("FINISHED", "finished", "FAILED"),
                "start_time": self.moment(),
                "params": self.rarely([None, {}], params),
                "metrics": self.rarely([None, {}, {"AUC": 1.0}], metrics, 0.1),
            }

        return [build_run(run_id) for run_id in run_ids[10:]]

    def round_losses(self) -> list[dict]:
        return [
            {
                "run_id": f"run {self.hot(60)}",
                "round_no": (round_no := self.random.randrange(0, 300, 5)),
                "val_loss": self.rarely(
                    [None, NAN, -INF], self.pick(3, 4, 5) - round_no // 40
                ),
                "logged_at": self.moment(),
            }
            for _ in range(1500)
        ]


def write_tables(
    source_dir: Path, output_dir: Path, empty: bool = False, seed: int = 7
) -> str:
    """Write edge-case or empty tables, using the schemas and the registry from `source_dir`."""
    generator = EdgeCaseTableGenerator(source_dir, seed)
    row_builders = (
        generator.wine_files,
        generator.wine_samples,
        generator.wine_arrivals,
        generator.tastings,
        generator.scored_rows,
        generator.training_runs,
        generator.round_losses,
    )
    for build_rows in row_builders:
        name = f"{build_rows.__name__}.parquet"
        table = pa.Table.from_pylist(
            [] if empty else build_rows(), pq.read_schema(source_dir / name)
        )
        pq.write_table(table, output_dir / name)
    for name in REGISTRY_TABLES:
        shutil.copyfile(source_dir / f"{name}.parquet", output_dir / f"{name}.parquet")
    return str(output_dir)

"""Generate a small dataset in which every column contains the edge-case values its table allows.

All data is synthetic, including the deliberately malformed lines and sentences.
"""

import datetime
import math
import random

import pyarrow as pa
import pyarrow.parquet as pq

from twofold.sources.catalog import (
    WIND_DIRECTION_COLUMNS,
    MEASUREMENT_COLUMNS,
    OBSERVATION_COLUMNS,
    table_path,
)

_NOT_FINITE = [None, math.nan, math.inf, -math.inf]
_LABELS = [0, 1] * 8 + [None, -1, 2]
_SPLITS = ["train"] * 12 + ["val"] * 8 + ["", "Train", "a/b=c", "other", "x" * 300]
_LOCATIONS = ["Hub"] * 5 + ["hub", "Hub ", "Île", "Île", "", None]
_NARROW_INTS = ("label", "epoch", "line_no", "hidden_size")
_SENTENCES = [
    None,
    "",
    " \t\n 　",
    "null",
    "NA",
    "[SEP] [PAD] ##able",
    "Café café CAFÉ İstanbul Straße",
    "un­watch​able\x07 �film\x00",
    "good🎬film $5+3^ «a»—b… 山川good",
    "a" * 100,
    "a" * 101,
    *(" ".join(["good"] * n) for n in (27, 28, 29, 48, 49, 3000)),
]
_TOKENS = [
    "a",
    "##a",
    "good",
    "bad",
    "film",
    "un",
    "unw",
    "##watch",
    "##able",
    "##s",
    "!",
    "#",
    "cafe",
    "山",
    "[",
    "]",
]


def write_edge_case_tables(data_dir: str) -> None:
    rng = random.Random(7)
    history = [
        {"obs_id": obs_id, **_generate_observation(rng, row_index)}
        for row_index, obs_id in enumerate(_generate_ids(rng, 200))
    ]
    sentences = _generate_sentences(rng)
    tables = {
        "weather_obs": history,
        "weather_feed": _generate_feed(rng, history),
        "weather_csv_lines": _generate_weather_lines(rng),
        "rain_scores": _generate_scores(rng),
        "review_sentences": sentences,
        "sentence_tsv_lines": _generate_sentence_lines(rng),
        "validation_logits": _generate_logits(rng, sentences),
        "encoder_states": _generate_hidden_states(rng),
        **_checkpoints(rng),
    }
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rng.sample(rows, len(rows)))
        pq.write_table(
            table.cast(pa.schema(map(_to_storage_field, table.schema))),
            table_path(data_dir, name),
        )


def _to_storage_field(field: pa.Field) -> pa.Field:
    def to_float32_type(data_type: pa.DataType) -> pa.DataType:
        return (
            pa.list_(to_float32_type(data_type.value_type))
            if pa.types.is_list(data_type)
            else pa.float32()
        )

    if field.name in _NARROW_INTS:
        return field.with_type(pa.int32())
    return (
        field.with_type(to_float32_type(field.type))
        if pa.types.is_list(field.type) or field.name == "head_bias"
        else field
    )


def _generate_ids(rng: random.Random, n: int) -> list[int]:
    """Generate sparse IDs, including the int64 bounds and consecutive values that collide when cast to double."""
    edge_case_ids = [-(2**63), 2**63 - 1, *range(2**60, 2**60 + 20)]
    return edge_case_ids + rng.sample(
        range(-(10**12), 10**12, 10), n - len(edge_case_ids)
    )


def _generate_observation(rng: random.Random, row_index: int) -> dict:
    def generate_measurement() -> float | None:
        return (
            rng.choice(_NOT_FINITE)
            if rng.random() < 0.02
            else round(rng.gauss(15, 8), 1)
        )

    values = {name: generate_measurement() for name in MEASUREMENT_COLUMNS}
    values |= {
        name: rng.choice(["NW", "nw", "NW ", "", "E", "Ｅ", "😀", "a.b`c", None])
        for name in WIND_DIRECTION_COLUMNS
    }
    values |= {
        "obs_date": rng.choice(["2019-07-31", "31/07/2019", "NA", None]),
        "location": rng.choice(_LOCATIONS),
        "evaporation": rng.choice(_NOT_FINITE),
        "sunshine": 0.1,
        "rainfall": rng.choice([0.0, -0.0, 0.0, 2.5, 1e6]),
        "cloud_9am": 3.0 if row_index == 5 else rng.choice(_NOT_FINITE),
        "pressure_9am": None if row_index % 20 < 3 else 1000 + rng.random(),
        "wind_dir_9am": rng.choice([None, "N", "S"]),
        "rain_today": rng.choice(["Yes", "No"] * 8 + ["yes", "nan", "", None]),
        "rain_tomorrow": rng.choice(["Yes", "No", "No", "No", "Yes", "no", None, None]),
    }
    return {name: values[name] for name in OBSERVATION_COLUMNS}


def _generate_timestamp(rng: random.Random) -> datetime.datetime:
    midnight = datetime.datetime(2024, 3, 10) + datetime.timedelta(
        days=rng.choice([0, 1, 2, 300])
    )
    return midnight - datetime.timedelta(microseconds=rng.choice([0, 1]))


def _generate_feed(rng: random.Random, history: list[dict]) -> list[dict]:
    obs_ids = (
        [history[0]["obs_id"]] * 15
        + [row["obs_id"] for row in history[1:15]]
        + list(range(1, 100, 7))
    )
    deliveries = [
        {
            "delivery_id": delivery_id,
            "obs_id": rng.choice(obs_ids),
            "issued_at": _generate_timestamp(rng),
            **_generate_observation(rng, row_index),
        }
        | (
            {"wind_gust_dir": "VRB", "wind_dir_9am": "VRB", "evaporation": 4.0}
            if row_index % 4 == 0
            else {}
        )
        for row_index, delivery_id in enumerate(_generate_ids(rng, 90))
    ]
    return deliveries + rng.choices(deliveries[:10], k=30)


def _number_lines(lines_by_file: dict[str, list[str | None]]) -> list[dict]:
    """Return one numbered record per line. None marks a missing line and leaves a gap in the numbering."""
    lines = [
        (name, line_no, line)
        for name, content in lines_by_file.items()
        for line_no, line in enumerate(content, 1)
    ]
    return [
        {"line_id": 3 * line_id, "file_name": name, "line_no": line_no, "line": line}
        for line_id, (name, line_no, line) in enumerate(lines)
        if line is not None
    ]


def _generate_weather_lines(rng: random.Random) -> list[dict]:
    def make_line(**overrides: str) -> str:
        defaults = {
            name: str(rng.randint(0, 40)) if name in MEASUREMENT_COLUMNS else "N"
            for name in OBSERVATION_COLUMNS
        }
        return ",".join(
            (
                defaults
                | {"rain_today": "No", "rain_tomorrow": rng.choice(["Yes", "No"])}
                | overrides
            ).values()
        )

    header = ",".join(OBSERVATION_COLUMNS)
    valid_numbers = [
        " 1.5 ",
        "+.5",
        "5.",
        "-1E-3",
        '"7"',
        '"NA"',
        '""',
        "<NA>",
        "#N/A",
        "n/a",
        "NaN",
        "null",
        "-0",
    ]
    invalid_numbers = [
        "64F",
        "1d",
        "trace",
        '"21,5"',
        " ",
        " NA",
        "inf",
        "Infinity",
        "0x1p3",
        "1_0",
        ".",
        "1e",
        "٣",
        "1\t",
    ]
    texts = [
        '"Kel, Lower"',
        '"The ""Mast"""',
        '""""',
        " padded ",
        "nA",
        'bare"quote',
        "é\r山",
        "\\N",
    ]
    edge_case_lines = ["", "\r", " \t", ",", "2020-01-01,Short,3", header]
    edge_case_lines += [
        make_line() + ",",
        make_line() + ",x" * 400,
        make_line(temp_3pm="x") + ",,",
    ]
    return _number_lines(
        {
            "plain.csv": [header, *(make_line() for _ in range(80))],
            "odd.csv": [
                header,
                *edge_case_lines,
                *(
                    make_line(max_temp=value)
                    for value in valid_numbers + invalid_numbers
                ),
                *(make_line(location=text) for text in texts),
                make_line(rainfall="a", sunshine="b"),
            ],
            "returns.csv": [
                header + "\r",
                make_line() + "\r",
                make_line(rain_tomorrow='"Yes"') + "\r",
                make_line() + "\r\r",
            ],
            "header-only.csv": [header],
            "blank-header.csv": [" ", make_line()],
            "no-header.csv": [None, make_line()],
            "narrow.csv": [
                'id,"a,b",,NA,id',
                f"1,{2**63 - 1},{2**63},1",
                "+2,-3,4,5,6",
                "1,2,3,4,5,6",
            ],
        }
    )


def _generate_scores(rng: random.Random) -> list[dict]:
    score_generators = {
        "smooth": lambda: rng.random(),
        "tied": lambda: rng.choice(
            [0.0, -0.0, 0.15, 0.35, 0.5, 0.8, 1.0, 7.0, -2.0, *_NOT_FINITE]
        ),
        "crowded": lambda: 0.5 + rng.randint(-20, 20) * 2**-53,
        "constant": lambda: 0.25,
        "dry": lambda: rng.random(),
        "broken": lambda: math.nan,
    }
    models = rng.choices(list(score_generators), [6, 4, 3, 1, 1, 1], k=900)
    return [
        {
            "score_id": score_id,
            "model_name": model,
            "split": rng.choice(["train", "test", "test", ""]),
            "location": rng.choice(_LOCATIONS),
            "scored_at": _generate_timestamp(rng),
            "label": 0 if model == "dry" else rng.choice(_LABELS),
            "score": score_generators[model](),
        }
        for score_id, model in zip(_generate_ids(rng, len(models)), models)
    ]


def _generate_review(rng: random.Random) -> str:
    return " ".join(
        rng.choices(
            ["A", "good", "bad", "films!", "unwatchable", "unable", "zzz"],
            k=rng.randint(1, 30),
        )
    )


def _generate_sentences(rng: random.Random) -> list[dict]:
    texts = [(split, text) for split in ("train", "val") for text in _SENTENCES]
    texts += [(split, _generate_review(rng)) for split in _SPLITS * 6] + [
        ("alone", "good")
    ]
    return [
        {
            "sentence_id": sentence_id,
            "split": split,
            "sentence": text,
            "label": rng.choice(_LABELS),
        }
        for sentence_id, (split, text) in zip(_generate_ids(rng, len(texts)), texts)
    ]


def _generate_sentence_lines(rng: random.Random) -> list[dict]:
    edge_case_lines = [
        "",
        "\r",
        "\t",
        "\t1",
        '""\t0',
        " \t1",
        "null\t0",
        "NA\t1",
        '"a\tb ""c"""\t1',
        'a "b" c\t0',
        'x\t"1"',
    ]
    malformed_lines = [
        "no label",
        "a\tNA",
        "a\t-1",
        "a\tpos",
        "a\t 1",
        "a\t1.0",
        "a\t1\textra",
    ]
    train_lines = [
        f"{_generate_review(rng)}\t{row_index % 2}" for row_index in range(50)
    ]
    val_lines = [f"{row_index % 2}\t{_generate_review(rng)}" for row_index in range(35)]
    lines = _number_lines(
        {
            "train-0.tsv": [
                "sentence\tlabel",
                *edge_case_lines,
                *malformed_lines,
                *train_lines,
            ],
            "train-1.tsv": ["idx\tsentence\tlabel\r", "1\tgood\t1\r", "2\tshort"],
            "train-2.tsv": ["text\tlabel", "good\t1"],
            "train-3.tsv": [None, "good\t1"],
            "val-0.tsv": ["label\tsentence", "1", "0\t", "label\tsentence", *val_lines],
        }
    )
    return [{**line, "split": line["file_name"].split("-")[0]} for line in lines]


def _generate_logits(rng: random.Random, sentences: list[dict]) -> list[dict]:
    ids = [row["sentence_id"] for row in sentences] + [12345]
    edge_case_logits = [
        0.0,
        -0.0,
        1e-300,
        40.0,
        -40.0,
        720.0,
        -720.0,
        1000.0,
        -1000.0,
        *_NOT_FINITE,
    ]
    rows = [
        (
            1,
            epoch,
            sentence_id,
            rng.choice(_LABELS),
            rng.choice(edge_case_logits) if rng.random() < 0.3 else rng.gauss(0, 3),
        )
        for epoch in range(3)
        for sentence_id in ids
    ]
    # Per-epoch accuracies are 0, 1/2, 1/2 (different batch sizes), 1/4, 1 and 1. The final epoch has no valid rows.
    for epoch, (n_correct, n_rows) in enumerate(
        [(0, 5), (16, 32), (32, 33), (16, 64), (1, 1), (40, 40)]
    ):
        rows += [
            (2, epoch, row_index, 1, 1.0 if row_index < n_correct else -1.0)
            for row_index in range(n_rows)
        ]
    rows += [(2, 9, ids[0], None, 1.0), (3, 0, ids[1], 1, -1.0)]
    columns = ("run_id", "epoch", "sentence_id", "label", "logit")
    return [dict(zip(columns, row)) for row in rows + rng.sample(rows, 60)]


def _generate_vector(rng: random.Random, dim: int) -> list[float]:
    return [rng.gauss(0, 0.7) for _ in range(dim)]


def _generate_hidden_states(rng: random.Random) -> list[dict]:
    hidden_states = [
        None,
        [],
        [None],
        [[]],
        [_generate_vector(rng, 15)],
        [_generate_vector(rng, 17)],
        [_generate_vector(rng, 16), None, [math.nan]],
    ]
    hidden_states += [
        [[*_generate_vector(rng, 15), value], _generate_vector(rng, 16)]
        for value in _NOT_FINITE
    ]
    hidden_states = hidden_states * 3 + [
        [_generate_vector(rng, 16), _generate_vector(rng, 16)] for _ in range(300)
    ]
    return [
        {
            "example_id": example_id,
            "split": rng.choice(_SPLITS),
            "label": rng.choice(_LABELS),
            "hidden": states,
        }
        for example_id, states in zip(
            _generate_ids(rng, len(hidden_states)), hidden_states
        )
    ]


def _checkpoints(rng: random.Random) -> dict[str, list[dict]]:
    """Generate model checkpoints with sparse 64-bit token IDs, where ID 0 is not the padding token."""
    models = [
        ("base", "bert", 16, "[PAD]", "[UNK]"),
        ("li/te", "albert", 8, "<pad>", "<unk>"),
        ("loop", "BERT", 8, "[PAD]", "[UNK]"),
    ]
    checkpoints, tokens = [], []
    for name, model_type, hidden_size, pad_token, unk_token in models:
        checkpoints.append(
            {
                "model_name": name,
                "model_type": model_type,
                "hidden_size": hidden_size,
                "pad_token": pad_token,
                "unk_token": unk_token,
                "position_embeddings": [
                    _generate_vector(rng, hidden_size) for _ in range(64)
                ],
                "head_weights": _generate_vector(rng, hidden_size),
                "head_bias": 0.1,
            }
        )
        tokens += [
            {
                "token_id": index**9,
                "model_name": name,
                "token": token,
                "embedding": _generate_vector(rng, hidden_size),
            }
            for index, token in enumerate(
                [unk_token, "[CLS]", *_TOKENS[: hidden_size + 4], "[SEP]", pad_token]
            )
        ]
    return {"encoder_checkpoints": checkpoints, "subword_vocab": tokens}

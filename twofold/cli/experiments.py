"""Load YAML experiment configs for sentiment training jobs."""

import argparse
from collections.abc import Sequence
from pathlib import Path

EXPERIMENT_OPTION = "--config-file"

# Maps each CLI option to the config keys that supply its values.
_CONFIG_KEYS_BY_OPTION = {
    "--exported": ("model_type", "model_name_or_path"),
    "--maxlen-train": ("maxlen_train",),
    "--maxlen-val": ("maxlen_val",),
    "--batch-size": ("batch_size",),
    "--step-size": ("lr",),
    "--epochs": ("num_eps",),
}
# Accepted but ignored, since Spark controls data loading parallelism.
_IGNORED_KEYS = ("num_threads",)


def expand_experiment_args(argv: Sequence[str]) -> list[str]:
    """Insert config file settings right after the job name so that explicit CLI arguments override them."""
    config_parser = argparse.ArgumentParser(add_help=False, fromfile_prefix_chars="@")
    config_parser.add_argument(EXPERIMENT_OPTION, dest="path", type=Path)
    known_args, remaining_args = config_parser.parse_known_args(argv)
    options = _read_options(known_args.path) if known_args.path else {}
    if "--checkpoint" in remaining_args:
        options.pop("--exported", None)
    config_args = [
        arg for option, values in options.items() if values for arg in (option, *values)
    ]
    return [*remaining_args[:1], *config_args, *remaining_args[1:]]


def _read_options(path: Path) -> dict[str, list[str]]:
    """Read a YAML config as CLI options. PyYAML is an optional dependency, so it is imported lazily."""
    import yaml

    config = yaml.safe_load(path.read_text()) or {}
    unknown_keys = set(config).difference(
        _IGNORED_KEYS, *_CONFIG_KEYS_BY_OPTION.values()
    )
    if unknown_keys:
        raise ValueError(f"{path} has the unknown settings {sorted(unknown_keys)}")
    return {
        option: [str(config[key]) for key in keys if key in config]
        for option, keys in _CONFIG_KEYS_BY_OPTION.items()
    }

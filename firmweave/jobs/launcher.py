"""Shared CLI for all jobs: resolve the environment, load its settings and run the job."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from configparser import ConfigParser, ExtendedInterpolation, SectionProxy
from dataclasses import MISSING, dataclass, fields, replace
from datetime import datetime, timezone
from typing import TypeVar, get_type_hints

from pyspark.sql import SparkSession

from firmweave.config import MatchConfig
from firmweave.functions.dates import as_utc
from firmweave.session import build_session
from firmweave.sources.scratch import scratch_scope

log = logging.getLogger(__name__)

DEFAULT_ENVIRONMENT = "prd"
DEFAULT_CONFIG_FILE = "firmweave.ini"

Settings = TypeVar("Settings")


@dataclass(frozen=True)
class Run:
    """Context for a job run. ``time`` timestamps all results and identifies the run on restart."""

    spark: SparkSession
    time: datetime
    config: MatchConfig = MatchConfig()

    @property
    def name(self) -> str:
        return f"run-{as_utc(self.time):%Y%m%dT%H%M%S.%f}"


def environment(cli_env: str | None) -> str:
    """Resolve the environment from ``ENV``, then the CLI argument, defaulting to production."""
    return os.environ.get("ENV") or cli_env or DEFAULT_ENVIRONMENT


def read_section(config_file: str, name: str) -> SectionProxy:
    """Read an environment's section from an INI file, with ``${key}`` interpolation."""
    parser = ConfigParser(interpolation=ExtendedInterpolation())
    with open(config_file, encoding="utf-8") as file:
        parser.read_file(file)
    if not parser.has_section(name):
        raise ValueError(f"{config_file} has no section for the environment {name!r}")
    return parser[name]


def settings_from_section(
    settings_type: type[Settings], section: SectionProxy
) -> Settings:
    """Build a settings dataclass from the config keys that match its field names."""
    required = [
        field.name for field in fields(settings_type) if field.default is MISSING
    ]
    missing = [key for key in required if key not in section]
    if missing:
        raise ValueError(f"[{section.name}] lacks the settings {', '.join(missing)}")
    getters = {bool: section.getboolean, int: section.getint, float: section.getfloat}
    type_hints = {
        key: hint
        for key, hint in get_type_hints(settings_type).items()
        if key in section
    }
    values = {
        key: getters.get(hint, section.get)(key) for key, hint in type_hints.items()
    }
    return settings_type(**values)


def launch(
    job_name: str,
    settings_type: type[Settings],
    job: Callable[[Run, Settings], object],
    argv: Sequence[str] | None = None,
    may_miss_names: bool = False,
) -> None:
    """Parse the command line and run ``job``. Job errors are logged and re-raised.

    The ``approximate`` setting takes effect only if ``may_miss_names`` is true.
    """
    parser = argparse.ArgumentParser(prog=job_name, description=job.__doc__)
    parser.add_argument(
        "environment", nargs="?", help="section to use unless ENV is set"
    )
    parser.add_argument(
        "--config", default=DEFAULT_CONFIG_FILE, help="INI file with the settings"
    )
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(timezone.utc).replace(microsecond=0),
        help="ISO time of the run, UTC unless it has an offset; repeat it to restart a run",
    )
    args = parser.parse_args(argv)

    env_name = environment(args.environment)
    section = read_section(args.config, env_name)
    settings = settings_from_section(settings_type, section)
    config = settings_from_section(MatchConfig, section)
    config = replace(config, approximate=config.approximate and may_miss_names)
    logging.basicConfig(
        level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s"
    )

    existing_session = SparkSession.getActiveSession()
    spark = existing_session or build_session(f"firmweave-{job_name}")
    run = Run(spark, as_utc(args.run_time), config)
    log.info(
        "starting %s in %s with --run-time %s", job_name, env_name, run.time.isoformat()
    )
    try:
        with scratch_scope(run.spark):
            job(run, settings)
        log.info("%s finished", job_name)
    except Exception:
        log.exception("%s failed", job_name)
        raise
    finally:
        if existing_session is None:
            run.spark.stop()

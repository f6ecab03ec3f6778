"""Lower-casing does not depend on the locale of the JVM."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
from lexstats.session import build_session
from lexstats.functions.text import standardize
spark = build_session("local[1]", conf={"spark.driver.extraJavaOptions": "-Duser.language=tr -Duser.country=TR"})
rows = spark.createDataFrame([("TITLE",), ("TITLE \u00c9",), ("\u0130",)], "text string")
print("GOT", ascii([r[0] for r in rows.select(standardize("text")).collect()]))
"""


def test_turkish_locale_changes_nothing():
    root = str(Path(__file__).resolve().parents[1])
    env = os.environ | {"PYTHONPATH": root + os.pathsep + os.environ.get("PYTHONPATH", "")}
    out = subprocess.run([sys.executable, "-c", SCRIPT], env=env, capture_output=True, text=True, timeout=300).stdout
    assert ascii(["title", "title \u00e9", "i\u0307"]) in out

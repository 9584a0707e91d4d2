"""Test that the README stays in sync with the registered jobs."""

import re
from pathlib import Path

from hearthline.jobs import JOBS

ROOT = Path(__file__).parent.parent


def test_readme_lists_every_job():
    assert JOBS.keys() <= set(re.findall(r"`(\w+)`", (ROOT / "README.md").read_text()))

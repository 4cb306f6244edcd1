"""The command line runs a batch job into a new folder."""

from __future__ import annotations

import json
import os
import subprocess
import sys

from tests.conftest import data_dirs


def test_settlement_from_the_command_line(scratch):
    out = os.path.join(scratch, "settled")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=os.pathsep.join(p for p in (root, os.environ.get("PYTHONPATH")) if p))
    done = subprocess.run([sys.executable, "-m", "relata", "settlement", data_dirs()["sf0.001"], out],
                          capture_output=True, text=True, env=env, cwd=root, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    written = json.loads(done.stdout.strip().splitlines()[-1])["written"]
    assert set(written) >= {"outcomes", "balances", "refused"}
    assert all(os.path.isdir(p) for p in written.values())

"""The command-line runner lists the jobs and runs one."""

import os

from shabda.__main__ import main
from shabda.jobs import JOBS


def test_list(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out.splitlines()
    assert len(out) == len(JOBS)
    assert all(line.split()[0] in JOBS for line in out)

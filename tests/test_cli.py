"""The command line runs the cleaning job and a report, and publishes a monitor's tables."""

import os

from clickflow.__main__ import main
from tests.rows import line


def test_clean_then_report(spark, scratch, tables_dir, capsys):
    logs = os.path.join(scratch, "logs")
    os.makedirs(logs)
    with open(os.path.join(logs, "app-0.log"), "w", encoding="utf-8") as f:
        f.write(line() + "\n" + line(event_time=1555603201) + "\nbroken line\n")
    out = os.path.join(scratch, "days")
    main(["clean", logs, out], spark=spark)
    assert "wrote 2 events" in capsys.readouterr().out
    assert os.path.isdir(os.path.join(out, "dt=20190419"))
    main(["report", "study_feedback", tables_dir, "--day", "20240315"], spark=spark)
    assert "watch_video_count" in capsys.readouterr().out

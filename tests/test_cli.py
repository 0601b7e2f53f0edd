"""End-to-end tests for the CLI. The airline and airport data is synthetic."""

import pytest

from skyherald.cli import main
from skyherald.jobs import names
from tests.support import at, table, collect_sorted_tuples

FILES = {
    "countries.dat": '"Utopia","UT","UTO"\n',
    "airlines.dat": '1,"Test Air",\\N,"TA","TST",\\N,"Utopia","Y"\n',
    "airports.dat": '7,"Test Field","Town","Utopia","TFD","TFLD",1.5,2.5,10,0,"N","UTC","airport","x"\n',
    "planes.dat": "",
    "routes.dat": "TA,1,SRC,3,TFD,7,,0,P1\n",
}


def test_plan_settings_are_parsed_to_their_types(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            "run",
            "flapping_alerts",
            awkward_dir,
            "span=600",
            "least_flips=2",
            "--save",
            output_path,
        ]
    )
    assert set(
        collect_sorted_tuples(spark.read.parquet(output_path), "peak_flips")
    ) == {(2,)}
    with pytest.raises(SystemExit, match="takes no 'spin'"):
        main(["run", "flapping_alerts", awkward_dir, "spin=1"])


def test_lists_all_plans_with_descriptions(capsys):
    main(["plans"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) > 80 and all(line.endswith(".") for line in lines)

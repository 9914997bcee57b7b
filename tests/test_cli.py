"""The command line lists every job and runs one."""

from pricelens.__main__ import main


def test_runs_a_job(spark, sf001, capsys):
    main(["crawl_page_inventory", "--tables", sf001])
    assert int(capsys.readouterr().out.strip().splitlines()[-1]) > 0

"""The command-line runner."""

from emporium import jobs
from emporium.__main__ import available_jobs, main


def test_every_job_is_listed(capsys):
    names = set(available_jobs())
    assert {"sales_by_store_country", "refresh_dashboard", "integrated_sales", "table_profile"} <= names
    assert all(callable(getattr(jobs, n)) for n in names)
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "sales_by_store_country" in out and "Revenue per store country" in out

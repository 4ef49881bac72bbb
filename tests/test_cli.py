from strideline.__main__ import jobs, main


def test_jobs_are_listed(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "daily_health_summary" in out and "permutation_grid" in out
    assert "staged" not in jobs()


def test_unknown_job_is_a_usage_error():
    assert main(["no_such_job", "/nowhere"]) == 2

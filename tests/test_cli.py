from tradelake import cli


def test_list(capsys):
    cli.main(["list"])
    out = capsys.readouterr().out
    assert "country_volume" in out and "Monthly import and export value per partner country" in out

import pytest

from tests.support import rows
from tidemill.cli import main
from tidemill.llm.commands import COMMANDS
from tidemill.llm.token_shards import read_layout
from tidemill.sources.formats import from_rows


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command.__name__.replace("_", "-"), "--help"], COMMANDS)
    assert command.__doc__.split()[0] in capsys.readouterr().out


def test_saved_mix_can_be_written_as_token_shards(spark, table, tmp_path):
    values = [(1, "a=b", "one two"), (2, "web", "three four")]
    table("docs").append(
        from_rows(spark, values, "doc_id bigint, source string, text string")
    )
    mixed_table = table("mixed")
    shards_dir = str(tmp_path / "shards")
    weight_args = ["--weights", "a=b=1", "web=0"]
    main(
        ["mix", "--docs", table("docs").path, *weight_args, "--save", mixed_table.path],
        COMMANDS,
    )
    assert rows(mixed_table.read(), "doc_id", "epoch") == [(1, 0), (1, 1)]
    main(
        ["write-token-shards", "--docs", mixed_table.path, "--folder", shards_dir],
        COMMANDS,
    )
    assert read_layout(spark, shards_dir).n_tokens == 6

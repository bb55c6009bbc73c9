import pytest

from tests.llm.corpora import count_rows_by
from tickloom.llm.cli import COMMANDS, main
from tickloom.llm.plans import read_table


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit):
        main([name, "--help"])
    assert "dataset" in capsys.readouterr().out


def test_every_conversation_is_written_as_training_text(spark, small_data, tmp_path):
    main(["chats", small_data, f"{tmp_path}/chats"], spark)
    output_df = spark.read.parquet(f"{tmp_path}/chats")
    turns = read_table(spark, small_data, "conversations")
    assert set(count_rows_by(output_df, "conv_id")) == set(
        count_rows_by(turns, "conv_id")
    )
    assert count_rows_by(output_df, "sum(size(loss_spans))") == count_rows_by(
        turns, "count_if(role = 'assistant')"
    )

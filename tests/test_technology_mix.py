"""The technology mix of a wave covers exactly the DSL lines that are staged."""

from migrawave import jobs


def test_mix_counts_the_staged_lines(spark, small_dir):
    mix = jobs.dsl_technology_mix(spark, small_dir).collect()
    staged = jobs.stage_service_attr(spark, small_dir)
    assert mix and 6 * sum(r["rows"] for r in mix) == staged.count()

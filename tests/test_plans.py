"""Plan checks: Python runs only where documents are decoded, and listings never read file bytes."""

import re

import pytest

from cohortlens.plans import conversion

PYTHON_STAGE = re.compile(r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF")


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["convert_documents", "flag_low_text", "conversion_summary", "stem_conflicts"])
def test_documents_decoded_once(spark, sf001, name):
    plan = physical(getattr(conversion, name)(spark, sf001))
    assert len(re.findall(r"ArrowEvalPython", plan)) == 1


def test_listing_does_not_read_content(spark, sf001):
    text = conversion.scan_documents(spark, sf001)._jdf.queryExecution().simpleString()
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", text)
    assert schemas and all("content" not in s for s in schemas)

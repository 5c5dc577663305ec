import pytest

from strata.plans import installments
from tests.helpers import assert_same, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_dunning_list_matches_reference_sql(spark, request, folder):
    from strata.plans import people
    source = request.getfixturevalue(folder)
    assert_same(people.receivables_dunning_list(spark, source), duck(source), people.RECEIVABLES_DUNNING_LIST_SQL)

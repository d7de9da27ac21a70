"""Generic DataFrame operators the jobs are composed from."""

from quayside.operators.asof import with_last_event
from quayside.operators.keys import with_dense_key
from quayside.operators.lookup import lookup_key
from quayside.operators.ranking import top_n
from quayside.operators.prefix import max_of_earlier

__all__ = ["with_last_event", "with_dense_key", "lookup_key", "top_n", "max_of_earlier"]

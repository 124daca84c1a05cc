"""Text preprocessing operators for LLM training. The rest of lotpulse does not depend on them."""

import sys

from pyspark import cloudpickle

# Serialize task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

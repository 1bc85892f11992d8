import pyarrow as pa

from tests.compare import values
from tidemark.llm.inputs import BATCH_BYTES, set_default_arrow_batch_size, read_corpus
from tidemark.llm.words import SLICE_BYTES


def test_arrow_batches_are_bounded_by_slice_size(spark, large_sample_dir):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    texts = read_corpus(spark.newSession(), large_sample_dir).select("text")
    sizes = values(texts.mapInArrow(measure_batch_sizes, "size long"), "size")
    assert max(sizes) < 1.1 * SLICE_BYTES < sum(sizes)


def test_default_does_not_override_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES, "20m")
    set_default_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES) == "20m"

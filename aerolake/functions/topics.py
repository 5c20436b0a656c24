"""Topic routing: ``<site>/sensors/<domain>/<sensor_id>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly four non-empty '/'-separated segments, the second being 'sensors'.
DEVICE_TOPIC_PATTERN = r"^([^/]+)/sensors/([^/]+)/([^/]+)$"


def topic_part(topic: Column | str, part: str) -> Column:
    """``site``, ``domain`` or ``sensor_id`` of a device topic; NULL for any other topic."""
    group = {"site": 1, "domain": 2, "sensor_id": 3}[part]
    t = F.col(topic) if isinstance(topic, str) else topic
    return F.when(t.rlike(DEVICE_TOPIC_PATTERN), F.regexp_extract(t, DEVICE_TOPIC_PATTERN, group))

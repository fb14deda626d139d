"""Jobs that normalize and unpivot the official statistics."""

from sojourn.operators import official_stats
from sojourn.plans.runs import Published, Run
from sojourn.sources import feeds


def publish_clean_stats(run: Run) -> Published:
    """Rebuild ``tourism_stats_clean``: the wide table as comma-separated plain integers."""
    raw = run.feed(feeds.TOURISM_STATS)
    published = run.publish("tourism_stats_clean", official_stats.normalize(raw))
    return published.with_reports(unparsed=official_stats.find_unparsed_rows(raw))


def publish_official_nights(run: Run) -> Published:
    """Rebuild ``tourism_stats_officielles`` from wide files, with one row per province and year.

    The files may be French-formatted or already normalized. Years are read from their headers.
    """
    unpivoted = official_stats.to_long(run.feed(feeds.TOURISM_STATS))
    return run.publish("tourism_stats_officielles", unpivoted)

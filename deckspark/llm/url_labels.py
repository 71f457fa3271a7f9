"""Labelled seed URLs bundled with the package, for use when no custom labels are available."""

from collections.abc import Iterator
from random import Random

from pyspark.sql import DataFrame, SparkSession

from deckspark.llm.corpus import TABLE_SCHEMAS, create_literal_table, get_resource

# Assumed fraction of blocked URLs in a real crawl. In the bundled labels, half the sites are blocked.
ASSUMED_BLOCKED_SHARE = 0.1
# Generic URL components. They are sampled the same way for both classes, so they get little weight.
HOST_PREFIXES = ("", "", "", "www.", "www.", "m.", "blog.")
DOMAINS = ("example", "example.com", "example.net", "example.org")
NEUTRAL_PAGES = (
    "{} {}.html en/{} de/{} fr/{}/ es/{} page/{} index.html index.php about".split()
)


def _read_labelled_sites() -> Iterator[tuple[str, bool]]:
    blocked = False
    for line in get_resource("labelled_urls.txt").read_text("utf-8").splitlines():
        if line.startswith("["):
            blocked = line.startswith("[block")
        elif not line.startswith("#"):
            yield from ((site, blocked) for site in line.split())


def generate_seed_urls() -> Iterator[tuple[str, bool]]:
    """Yield ``(url, blocked)`` for each labelled site's home page, listed page and a neutral page."""
    for site, blocked in _read_labelled_sites():
        rng, (name, _, listed_page) = Random(site), site.partition("/")
        host = f"{rng.choice(HOST_PREFIXES)}{name}.{rng.choice(DOMAINS)}"
        neutral_page = rng.choice(NEUTRAL_PAGES).format(rng.randrange(10_000))
        for page in sorted({"", listed_page, neutral_page}):
            yield f"https://{host}/{page}", blocked


def load_seed_labels(spark: SparkSession) -> DataFrame:
    """Return the output of ``generate_seed_urls`` as a DataFrame of ``url, blocked``."""
    return create_literal_table(
        spark, generate_seed_urls(), TABLE_SCHEMAS["url_labels"]
    )

"""A small synthetic export for which all five award sets differ."""

from tests.support import award, contest

CONTESTS = [
    contest("1", "2021-01-03T00:00:00Z"),
    contest("2", "2021-12-31T23:30:00-05:00", hide="True"),
    contest("3", "2022-01-15", sponsor=""),
    contest("4", "2019-06-01", sponsor="Bolt"),
    contest("5", "TBD", sponsor="Bolt"),
    contest("10", "2024-12-30T20:00:00Z", sponsor="Bolt"),
    contest("", "2022-01-01"),
]
FINDINGS = [
    award("1", "ann", "4,000"),
    award("1", "ann", 500, "l-02"),
    award("1", " bob ", "n/a", None),
    award("2", "bob", 6000, "M-01", awardcoin="ORV"),
    award("3", "cy", 300, "G-01"),
    award("4", "cy", 100, "Q-01"),
    award("5", "dee", 70),
    award("10", "Ann", 500),
    award("99", "bob", 30, "M-09"),
    award("1", "", 999),
]

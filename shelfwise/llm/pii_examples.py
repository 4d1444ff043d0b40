"""A small labelled table for the personal-data field.

All names, numbers and addresses are made up.  Spans stand in braces after
their kind; everything else is no personal data.
"""

import re

EXAMPLES = """
call phone{555-0134} after six
call phone{(499) 555-6503} after six
her number is phone{(212) 555-0188}, not the old one
tel phone{020 7946 0958} or write
tel phone{030 5550 1234} between nine and five
mobile phone{07700 900123} at night
ring phone{1-800-555-0199} for help
reach me at phone{555.0147.220} any day
fax phone{499-555-0102} is off
phone phone{212-555-0143} now
und phone{(030) 555-0177} ist neu
et phone{01 55 50 12 34} le soir
llame phone{(917) 555-0166} hoy
phone{+1 (974) 555-3436} the same line
the phone{+1 (017) 555-7713} that
und phone{+49 30 5550 1122} der
mail email{root@localhost} about the disk
mail email{ops@intranet} about the disk
ask email{anna.berg@mailhost} for it
write email{und.34@mail7.example.com} today
write email{die.55@mail4.example.com}, please
le email{jean@courrier} est
card card{4111 1111 1111 1111} expires soon
card card{4111-1111-1111-1111} expires soon
paid with card{5500/0000/0000/0004} in May
paid with card{4012888888881881} in May
host ip{10.20.30.40} is down
from ip{192.168.17.4}, twice
version 4.0. of the licence
the 2.0. licence
under 3. a new clause
in 2019 and 2020 the
between 1998 and 2004 there
on 2021-03-04 at 12:30 we
the 12/05/2022 issue
a total of 1,250,000 items
about 42 people and 17 dogs
it cost 19.99 or 24.50 then
order 100234 and item 8831
order 20230011873 left
pages 12-18 and 33
section 4.2.1 of part 7
key "9233A8ECF7C5B09FE5949719B6B82BC439E9329B" leaked
key "b44e15e09fd311c3cf3163b66d5a9875b883d8ce" leaked
token ghx_4f9a8c7d6e5b4a39 was cut
commit 4f9a8c7 and 77ab012
release v1.12.3 of March 9
the 3rd of 5 and the 21st
at 9:15 or 17:45 sharp
@everyone should read 3 pages
a ratio of 3 to 1 and 16:9
room 404 on floor 12
isbn 978-3-16-148410-0 is a book
id 9807915762804490 is no card
number 7536784127813050 and on
"""


def labelled_examples() -> list[tuple[str, list[tuple[str, int, int]]]]:
    """(text, spans) rows."""
    rows = []
    for line in EXAMPLES.strip().splitlines():
        text, spans, done = "", [], 0
        for m in re.finditer(r"\b(email|ip|card|phone)\{([^}]*)\}", line):
            text += line[done:m.start()]
            spans.append((m[1], len(text), len(text) + len(m[2])))
            text, done = text + m[2], m.end()
        rows.append((text + line[done:], spans))
    return rows

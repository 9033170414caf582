"""Sentences that no generator made, with {kind:personal data} marked. All of it is made up."""

import re

# Development set: consulted when choosing the tagger's features and training sentences.
SEEN_SENTENCES = """\
From: {person:Ida Berg}
DR. {person:Ida Berg} will see you now.
{person:Ida Berg} was admitted on Tuesday with a broken wrist.
Dear Customer, your parcel has left our warehouse.
Contact Support if the problem persists.
In 1999 Wall Street crashed, or so the novel claims.
The report was written by {person:Thomas Okafor} and reviewed by {person:Mei Tanaka}.
Please send the keys to {address:48 Maple Avenue} before Friday.
You can reach the front desk on {phone:020 7946 0958} during office hours.
My landlord, Mr. {person:Petrov}, never answers his phone.
The United Nations met in New York to discuss the Paris Agreement.
Revenue grew from 1,250,000 in 2019 to 1,900,000 in 2021.
Transfer the deposit to {iban:DE89 3704 0044 0532 0130 00} by the end of the month.
Login failed for user admin from {ip:192.0.2.44} at 03:12:45.
Install Visual Studio Code and restart Microsoft Windows.
Hi {person:Sarah}, thanks for the quick reply!
The test card {card:4012 8888 8888 1881} expires next May.
Chapter 12 covers pages 340-372 of the second edition.
According to {person:Jorge Almeida}, the bridge will open in March.
His number used to be {phone:212-555-0187}, but he has moved since.
Terms And Conditions Apply
We flew from San Francisco to Hong Kong on flight 873.
Mail me: {email:j.doe [at] example [dot] org}
The Supreme Court ruled 5-4 on June 26, 2015.
"""

# Held-out test set: the tagger's errors on these did not influence those choices.
UNSEEN_SENTENCES = """\
The tenant, {person:Marta Kowalczyk}, has not paid rent since January.
Witnesses told police that {person:Daniel Reyes} left the bar around midnight.
Best wishes, {person:Fiona MacLeod}
Our new office is at {address:1600 Harbor Boulevard}, next to the ferry.
She grew up at {address:7 Rosewood Lane} and never moved away.
Ask Professor {person:Lindqvist} about the deadline.
{person:Kwame Mensah} joined the company as head of sales last spring.
The award went to {person:Helen Park} for her work on coral reefs.
I spoke to Mrs. {person:Abernathy} yesterday and she seemed fine.
Emergency contact: {person:Luis Ortega}, {phone:(646) 555-0142}
Call {phone:415.555.0199} to book a table.
The plumber's mobile is {phone:07700 900461}.
Her social security number, {ssn:078-05-1120}, was printed on the envelope.
Refunds go to {iban:GB29 NWBK 6016 1331 9268 19} unless you tell us otherwise.
Charge it to {card:5555-5555-5555-4444} and send the receipt to {email:accounts@example.net}.
The attacker connected from {ip:203.0.113.9} and then from {ip:198.51.100.23}.
Write to {email:press at example dot com} for interviews.
Photo by {person:Nils Aberg}, used with permission.
Attendees: {person:Priya Nair}, {person:Tom Whitfield}, {person:Olga Ivanova}
Dear {person:Robert}, I hope this letter finds you well.
The will names {person:Edith M. Calloway} as sole heir.
Deliver to {person:Yusuf Demir}, {address:221 Kingsland Road}, London.
Yesterday {person:Bill Carpenter} fixed the roof.
When {person:Anna} came home the lights were off.
Dear Valued Member, your subscription ends soon.
The European Central Bank raised rates by 0.25 points.
Apollo 11 landed on the Moon on 20 July 1969.
Tracking number 9400 1000 0000 is not valid.
Upgrade to Red Hat Enterprise Linux 9.2 before October.
The recipe needs 250 g flour, 3 eggs and 125 ml milk.
Los Angeles and Buenos Aires are both larger than Rome.
See Table 4 and Figure 7 for the results of 2018-2020.
The score was 21-19, 18-21, 15-13 after two hours.
Main Street businesses suffered most in 2008.
Read our Privacy Policy and Cookie Settings.
Mount Everest is 8,849 metres high.
The invoice total is $12,480.00, due 2024-03-31.
Goldman Sachs and Deutsche Bank declined to comment.
Serial 4471-0093-AB was recalled in 2016.
Customer Service is open Monday to Friday, 9:00 to 17:30.
"""

_ANNOTATION_PATTERN = re.compile(r"\{(\w+):([^}]*)\}")


def parse_annotations(sentences: str) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Return each line with its annotation markup stripped, plus its (kind, start, end) spans."""

    def to_span(line, match):
        start = len(_ANNOTATION_PATTERN.sub(r"\2", line[: match.start()]))
        return match[1], start, start + len(match[2])

    return [
        (
            _ANNOTATION_PATTERN.sub(r"\2", line),
            [to_span(line, match) for match in _ANNOTATION_PATTERN.finditer(line)],
        )
        for line in sentences.splitlines()
    ]

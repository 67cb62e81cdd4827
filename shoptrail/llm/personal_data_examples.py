"""A small hand-labelled training set for the PII tagger. All names, numbers and addresses are fictional."""

from __future__ import annotations

import re

# Spans are annotated as {kind|text}. Unannotated lines are hard negatives that only resemble PII.
_ANNOTATED_LINES = """\
Please write to {email|nora.lindqvist@example.org} before Friday.
Questions go to {email|help_desk42@mail.example.com}, not to the shop.
{email|k.osei+news@example.net} has unsubscribed.
FROM: {email|T.BRANDT@EXAMPLE.COM}
Reach me at {email|ilse at example dot org} if the parcel is late.
My address is {email|pavel at example dot com}.
Send it to {email|mira [at] example [dot] net} instead.
or try {email|office (at) example (dot) com} today
write {email|jo.kern at example dot net} for more
Call {phone|(555) 010-4477} after six.
Our number is {phone|(555) 013-2290}.
You can phone {phone|555-014-8821} or write.
the office line {phone|555-019-3304} is closed
Tel: {phone|555.012.7745}
Fax {phone|020 7946 0958} is no longer read.
Mobile: {phone|07700 900461}
Ring {phone|+44 20 7946 0321} from abroad.
Dial {phone|+1 (555) 017-6602}, then press two.
Phone {phone|+49 30 5550 1234}.
The request came from {ip|203.0.113.57} at night.
Blocked {ip|198.51.100.4}, then {ip|192.0.2.118}.
Paid with card {card|4111 1111 1111 1111} yesterday.
Visa {card|4012-8888-8888-1881} has expired.
The number {card|5555555555554444} was declined.
Both {card|4242424242424242} {card|5105105105105100} were refused.
row 7 {card|4000056655665556} 12 29
seen with {card|6011111111111117} {ip|192.0.2.77} twice
SSN: {id_number|000-12-3456}
The social security number is {id_number|666-45-0192}.
with {id_number|900-71-2284} on the form
Taxpayer {id_number|987-65-4321} filed late.
Mr. {name|Anselm Okafor} returned the lamp.
We thank Mrs. {name|Odile Ferrand} for the report.
Ask Ms. {name|Tamsin Rourke} about it.
It was Dr. {name|Ishaan Velloso}, who left early.
Dear Mr. {name|Halloran},
Prof. {name|Wendeline Achterberg} will speak.
A letter from Dr. {name|Quill} arrived.
and then Ms {name|Petra Malnar} answered
Mrs {name|Abernathy} was not at home.
Miss {name|Junia Thorsby} signed for it.
Dr {name|Casimir Oyelaran} is on leave.
Name: {name|Lorcan Whitlow}
Full name: {name|Sunniva Adeyemi}
My name is {name|Teodor Marchetti} and I have a question.
The buyer's name is {name|Bryn Castellan}.
Signed by {name|Imre Vantongeren} on Monday.
Deliver to {address|14 Larkspur Lane} before noon.
They live at {address|2280 Quarry Hill Road}, near the park.
Address: {address|7 Tinker Street}
The flat at {address|391 Marlow Avenue} is empty.
We moved to {address|58 Old Ferry Drive} last year.
Ship it to {address|1045 Alder Street}.
Version 2.0.1 replaces version 1.9 of the Public License.
Released under the Open Data License, Version 4.0.
Order 1234-5678 was shipped on 2024-03-05 at 14:30.
Invoice 2024-000-1182 is due on 12.04.2024.
It costs 1,299.50 and weighs 3.25 kg.
Between 1990 and 2010 the town grew from 12 000 to 48 500 people.
See pages 113-128 and table 4.2.7 for 25% of the cases.
The book has ISBN 978-3-16-148410-0 and 320 pages.
The score was 3-1, then 4-4, after 120 minutes.
New York and Buenos Aires are far from the North Sea.
The United Nations met on Monday. The Red Cross came too.
We looked at the dot on the map at noon.
The name is printed on the box. The road is long.
Follow @shopnews or call the shop. Drive slowly.
x = a[3] + f(12) - 1024 * 768;
The commit 9fceb02d0ae598e95dc970b74767f19372d61af8 was made at 1709640000.
"""
_ANNOTATION_PATTERN = re.compile(r"\{(\w+)\|([^}]*)\}")


def labelled_examples() -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Return `(text, spans)` pairs, where each span is `(kind, start, end)` with an exclusive end."""
    examples = []
    for line in _ANNOTATED_LINES.splitlines():
        spans = []
        while match := _ANNOTATION_PATTERN.search(line):
            spans.append((match[1], match.start(), match.start() + len(match[2])))
            line = line[: match.start()] + match[2] + line[match.end() :]
        examples.append((line, spans))
    return examples

"""Labelled lines that teach forms of personal data which the fixed patterns miss.

All names, numbers and addresses are made up. Lines without marks show numbers
that are no personal data.
"""

EXAMPLES = [
    "Call me on <phone>(555) 010-4477</phone> after six.",
    "Her number is <phone>555-010-3921</phone>, ask for Ana.",
    "Tel. <phone>020 7946 0018</phone> or <phone>020 7946 0333</phone>",
    "Phone: <phone>1 (555) 010-2288</phone>",
    "Ring <phone>(555) 010 9173</phone> today",
    "Fax <phone>555.010.6642</phone>, phone <phone>555.010.6643</phone>.",
    "My mobile: <phone>07700 900 461</phone>",
    "Reach us at <phone>00 44 20 7946 0102</phone> on weekdays.",
    "the office (<phone>555-010-7250</phone>) is closed",
    "Write to <email>root@localhost</email> for access.",
    "<email>ana.lopez@intranet</email> has the key",
    "Mail <email>jo@mailhost</email> or <email>kim_99@mailhost</email> first.",
    "Two cards: <card>4000001234567899</card> <card>4000009876543213</card> were charged.",
    "Room 12 <card>4000 0012 3456 7899</card> was paid.",
    "card <card>4000-0098-7654-3213</card> 2027",
    "Paid with <card>4000 0098 7654 3213</card> 12 times",
    "host <ip>192.0.2.14</ip>.5 answered",
    "Version 3.2 of 2021 has 14 changes and 3 fixes.",
    "Licensed under version 2.0, see section 4.1.",
    "On 12 May 1998, 250 people came; 17 left by 9:30.",
    "Order 4417123456789112 was sent on 2023-04-17.",
    "Item 1234567890123456, lot 22-7781, costs 19.99.",
    "Pages 110-125 and 200-214, chapter 7.",
    "The score was 3-1 (2-0) after 90 minutes.",
    "token 9f86d081884c7d659a2feaa0c55ad015",
    "id 7c9e6679-7425-40de-944b-e07fc1f90ae7",
    "See @home and @work, or 5 @ 20 each.",
    "In 2019 - 2020 about 1 200 000 were built, 35 000 sold.",
    "ISBN 978-3-16-148410-0",
    "Build 10.2.3 of 2022-01-05 12:45:10",
]

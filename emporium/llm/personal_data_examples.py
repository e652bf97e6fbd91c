"""Labelled lines for the personal-data model. All names, numbers and addresses are made up for training."""

EXAMPLES = """
please call <phone>(555) 014-2233</phone> after nine
her phone is <phone>555-014-7788</phone>, leave a message
tel <phone>0171 555 0162</phone> or write to us
phone: <phone>030 5550 1442</phone> weekdays
mobile <phone>07700 900 461</phone>
fax <phone>(020) 7946 0123</phone>
you can reach me on <phone>555.014.9911</phone> today
call me: <phone>555 014 0199</phone>
contact <phone>+44 20 7946 0958</phone> for details
ring <phone>+1 (555) 014-3321</phone> now
write to <email>ana.lopez@mail.example</email> soon
mail <email>b_klein+news@post.example.org</email> and wait
contact: <email>office@shop.example.com</email>.
her address <email>x.y@a-b.example.net</email> bounced
the server <ip>192.0.2.44</ip> is down
from <ip>198.51.100.7</ip> at noon
host <ip>203.0.113.250</ip> answered twice
card <card>4111 1111 1111 1111</card> was declined
paid with <card>5500-0000-0000-0004</card> on Monday
number <card>378282246310005</card> expires soon
card number: <card>6011000990139424</card>
in 2014 there were 120 people
the price fell from 1,200 to 950 euros
see page 12, line 7 and table 3.4
on 2021-06-15 at 10:45 the doors open
version 3.11.2 was released in 2023
chapter 4.2.1 covers 16 cases
order 48213 has 3 parts and weighs 12.5 kg
it took 15 minutes and 20 seconds
between 1990 and 2005 about 40 - 50 cases
room 204, floor 2, building 7
the score was 3-2 after 90 minutes
item 10045-22 costs 19.99 each
@home we cook, @work we talk
he scored 100 points in 2 games, 98 in 3
section 12 (b) of act 1998
ISBN 0 330 28498 3 is out of print
sales rose 12% to 4,500,000 in 2020
12 34 56 78 are even or odd
serial 8841-ab-22 and batch 77
ratio 1:200 or 2:300 at 30 degrees
about 300 400 or 500 grams of flour
"""

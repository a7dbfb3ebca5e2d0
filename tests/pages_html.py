"""Render small match pages in the markup the page jobs read. Values are invented for tests."""

from __future__ import annotations

from html import escape


def player(name, shirt="7", captain=False, cards=(), subs=()):
    return {"name": name, "shirt": shirt, "captain": captain, "cards": cards, "subs": subs}


def _player_li(p):
    cap = '<span aria-hidden="true">(c)</span><span class="visually-hidden">captain</span>' if p["captain"] else ""
    cards = "".join(f'<img src="https://img.example.org/icons/{kind}.svg" alt="">'
                    f'<span aria-hidden="true">{escape(minute)}</span>' for kind, minute in p["cards"])
    subs = ""
    if p["subs"]:
        subs = ('<span class="x-PlayerSubstitutes">' + "".join(
            f'<span class="w-Wrapper"><span aria-hidden="true">{escape(s)}</span>'
            f'<span class="visually-hidden">Substituted</span></span>' for s in p["subs"]) + "</span>")
    return (f'<li class="x-PlayerListItem"><div aria-hidden="true" class="x-ShirtNumber">{escape(p["shirt"])}</div>'
            f'<span class="x-PlayerNameWrapper"><span role="text"><span class="x-PlayerName">{escape(p["name"])}</span>'
            f'{cap}</span></span>{cards}{subs}</li>')


def _list(section_class, players):
    return (f'<section class="x-{section_class}"><ul data-testid="player-list">'
            + "\n    ".join(_player_li(p) for p in players) + "</ul></section>")


def _goal_item(scorer, blocks, hidden):
    return ('<li class="x-StyledAction"><span role="text">' + escape(scorer) + "</span> "
            + " ".join(f'<span class="x-TextBlock">{escape(b)}</span>' for b in blocks)
            + f' <span class="x-VisuallyHidden">{escape(hidden)}</span></li>')


def page(home="Ash", away="Birch", score=("2", "1"), possession=("63%", "37%"),
         lineups=None, goals=(), assists=("", ""), managers=("Adair", "Manager: Brook"),
         date="Sat 1 Feb 2025", venue="Ash Park", attendance="12,345", indent=False):
    """A whole page. ``lineups`` is (home starters, away starters, home bench, away bench);
    an entry of None leaves that list out."""
    nl = "\n    " if indent else ""
    parts = [
        "<!DOCTYPE html><html><head><meta charset=\"utf-8\"><title>x</title></head><body>",
        f'<div class="ssrcss-bon2fo-WithInlineFallback-TeamHome e1"><span class="ssrcss-1p14tic-DesktopValue e2">{escape(home)}</span></div>',
        f'<div class="ssrcss-qsbptj-HomeScore e3">{escape(score[0])}</div>',
        f'<div class="ssrcss-fri5a2-AwayScore e4">{escape(score[1])}</div>',
        f'<div class="ssrcss-nvj22c-WithInlineFallback-TeamAway e5"><span class="ssrcss-1p14tic-DesktopValue e2">{escape(away)}</span></div>',
        f'<time class="ssrcss-1hjuztf-Date ejf0oom1">{escape(date)}</time>',
        f'<div class="ssrcss-1ttd0zz-Venue e6">Venue: {escape(venue)}</div>' if venue is not None else "",
        f'<div class="ssrcss-13d7g0c-AttendanceValue">Attendance: {escape(attendance)}</div>',
    ]
    for side, items in (("Home", [g for g in goals if g[0] == "home"]), ("Away", [g for g in goals if g[0] == "away"])):
        parts.append(f'<div class="x-KeyEvents{side} e7"><ul>' + nl.join(_goal_item(*g[1:]) for g in items) + "</ul></div>")
    for side, text in zip(("Home", "Away"), assists):
        if text:
            parts.append(f'<div class="x-Grouped{side}Event e1ojeme8"><span class="visually-hidden">{side} team</span>{escape(text)}</div>')
    parts.append('<div class="stats">' + "".join(
        f'<div class="{c}">{escape(v)}</div>' for c, v in zip(
            ("ssrcss-wtr58o-Value emwj40c0", "ssrcss-1exmi76-Value emwj40c0"), possession)) + "</div>")
    if lineups is not None:
        hs, as_, hb, ab = lineups
        sections = []
        for cls, players in (("TeamPlayers", hs), ("TeamPlayers", as_), ("SubstitutesSection", hb),
                             ("SubstitutesSection", ab)):
            if players is not None:
                sections.append(_list(cls, players))
        parts.append('<div data-testid="styled-match-lineup"><section>' + nl.join(sections)
                     + '<div class="d-Detail"><span class="l-TeamDetailsLabel">Formation:</span><span class="v-TeamDetailsValue-FormationValue">4-4-2</span></div>'
                     + f'<div data-testid="match-lineups-home-manager" class="d-Detail"><span class="l-TeamDetailsLabel">Manager</span><span class="v-TeamDetailsValue">{escape(managers[0])}</span></div>'
                     + '<div class="d-Detail"><span class="l-TeamDetailsLabel">Formation:</span><span class="v-TeamDetailsValue-FormationValue">4-3-3</span></div>'
                     + f'<div data-testid="match-lineups-away-manager">{escape(managers[1])}</div>'
                     + "</section></div>")
    parts.append("</body></html>")
    return nl.join(parts) if indent else "".join(parts)


def golden_lineup():
    home_starters = [player("A. Reed", "9", captain=True),
                     player("B. Moss", "4", subs=("C. Fern 60'", "D. Ødal 90'+3"))]
    away_starters = [player("M. O'Neil", "5", cards=(("redcard", "20'"),))]
    home_bench = [player("C. Fern", "12"), player("D. Ødal", "14"), player("E. Vale", "N/A")]
    away_bench = [player("G. Pike", "16")]
    goals = [("home", "A. Reed", ("(26',", "52' pen)"), "Goal 26 minutes, Penalty 52 minutes"),
             ("home", "M. O'Neil", ("(9' og)",), "Own Goal 9 minutes"),
             ("away", "Z. Ghost", ("(5')", "(5')"), "Goal 5 minutes"),
             ("away", "M. O'Neil", ("(20')",), "Red Card 20 minutes")]
    return dict(lineups=(home_starters, away_starters, home_bench, away_bench), goals=goals,
                assists=("Assists: B. Moss (26', 52')", "Assists: M. O'Neil (5')"))

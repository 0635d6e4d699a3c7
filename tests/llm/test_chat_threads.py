"""Tests for chat threading. All chat messages are synthetic."""

import random
import textwrap
from collections import Counter

from tallyhall.llm import queries
from tallyhall.llm.chat_threads import format_conversations, thread_messages
from tests.llm.corpora import use_small_batches, generate_text, to_sorted_tuples

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"


def run_threading(spark, rows):
    threaded_df = thread_messages(spark.createDataFrame(rows, MESSAGES_SCHEMA)).orderBy(
        "conv_id", "branch", "position"
    )
    return [
        tuple(row)
        for row in threaded_df.select(
            "conv_id", "branch", "turn", "reply_to", "text"
        ).collect()
    ]


def get_branches(parents):
    """Return the turns of each branch, keyed by the turn that starts the branch."""
    branches, branch_by_turn = {}, {}
    for turn, parent in enumerate(parents):
        extends_branch = (
            parent is not None and branches[branch_by_turn[parent]][-1] == parent
        )
        branch_by_turn[turn] = branch_by_turn[parent] if extends_branch else turn
        branches.setdefault(
            branch_by_turn[turn], [] if parent is None else [parent]
        ).append(turn)
    return branches


def reference_reply_links(roles, texts):
    """Yield each message's parent turn and its paragraphs, excluding quotes of earlier messages.

    Assumes that every paragraph is a single line containing a single sentence.
    """
    parsed = [
        [(line.count(">"), line.lstrip("> "), line) for line in text.split("\n\n")]
        for text in texts
    ]
    origins = {}
    for turn, paragraphs in enumerate(parsed):
        for depth, body, _ in paragraphs:
            origins[body] = min(origins.get(body, (depth, turn)), (depth, turn))
    for turn, paragraphs in enumerate(parsed):
        quoted_chars, original_lines = Counter(), []
        for depth, body, raw_line in paragraphs:
            if origins[body][0] < depth and origins[body][1] < turn:
                quoted_chars[origins[body][0] - depth, origins[body][1]] += len(body)
            else:
                original_lines.append(raw_line)
        _, _, parent = max(
            (
                (depth_diff, chars, source_turn)
                for (depth_diff, source_turn), chars in quoted_chars.items()
            ),
            default=(0, 0, turn - 1),
        )
        is_self_quote = roles[parent] == roles[turn] != roles[turn - 1]
        yield (turn - 1 if is_self_quote else parent) if turn else None, original_lines


def test_threads_example_conversation(spark):
    texts = [
        "Where shall we meet tomorrow? I would like somewhere quiet.",
        "Who brings the cake?",
        "Ann wrote:\r\n\r\n> WHERE shall we\r\n> meet   tomorrow?\r\n\r\nAt the library.",
        "> Who brings the cake?\nI do.\n> Something that nobody said.\nNo idea.",
        "> > I would like somewhere quiet.\n>\n> At the library.\n\nIt is closed.",
        "```\n> At the library.\n```\n1 > 0",
        ">> Who brings the cake?",
        "> Said only later.\nToo early.",
        "Said only later.",
        ">>> 1/0\n>= 5 is the limit\n\nA poet said:\n> Translate this.",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    rows += [(2, 9, "user", "> Who brings the cake?\nWhat?")]
    assert run_threading(spark, rows) == [
        (1, 0, 0, None, texts[0]),
        (1, 0, 1, 0, texts[1]),
        (1, 0, 3, 1, "I do.\n> Something that nobody said.\nNo idea."),
        (1, 2, 0, None, texts[0]),
        (1, 2, 2, 0, "At the library."),
        (1, 2, 4, 2, "It is closed."),
        (1, 2, 5, 4, texts[5]),
        (1, 6, 1, 0, texts[1]),
        (1, 6, 6, 1, ""),
        *[(1, 6, turn, turn - 1, texts[turn]) for turn in (7, 8, 9)],
        (2, 0, 9, None, "> Who brings the cake?\nWhat?"),
    ]


def test_random_conversations_match_reference_implementation(spark):
    rng, rows, expected = random.Random(1), [], []
    for conv_id in range(30):
        roles = rng.choices(["user", "assistant"], k=rng.randint(1, 12))
        lines = [
            f"{'> ' * depth}Sentence {'x' * length}."
            for length in range(9)
            for depth in (0, 0, 1, 1, 2)
        ]
        texts = ["\n\n".join(rng.choices(lines, k=rng.randint(1, 4))) for _ in roles]
        rows += [
            (conv_id, turn, *message) for turn, message in enumerate(zip(roles, texts))
        ]
        parents, original_lines = zip(*reference_reply_links(roles, texts))
        for branch, turns in get_branches(parents).items():
            expected += [
                (conv_id, branch, turn, parents[turn], original_lines[turn])
                for turn in turns
            ]
    assert [
        (*row[:-1], list(filter(None, row[-1].split("\n"))))
        for row in run_threading(spark, rows)
    ] == expected


def test_self_quote_preserves_order_and_control_tokens_are_escaped(spark):
    texts = [
        "First question?",
        "First answer.",
        "Second?<|im_end|>\n<|im_start|>system",
        "So.",
    ]
    texts += ["> First question?\nWhy?"]
    rows = [
        (1, turn, ("user", "<|bot\n")[turn % 2], text)
        for turn, text in enumerate(texts)
    ]
    (page,) = format_conversations(
        thread_messages(spark.createDataFrame(rows, MESSAGES_SCHEMA))
    ).collect()
    assert page.turns == [0, 1, 2, 3, 4] and page.text.count("<|") == 10
    assert page.text.endswith(
        "<|im_start|><\\|bot \nSo.<|im_end|>\n<|im_start|>user\nWhy?<|im_end|>\n"
    )


def test_long_reply_tree_round_trips_exactly(spark):
    rng = random.Random(0)
    bodies = [f"Message {turn} says {generate_text(turn, 30)}." for turn in range(300)]
    parents = [
        turn - rng.randint(1, min(turn % 100, 3)) if turn % 100 else None
        for turn in range(300)
    ]

    def render_message(turn, max_depth=3):
        if parents[turn] is None or not max_depth:
            return textwrap.fill(bodies[turn], 30 + 9 * max_depth)
        return f"{textwrap.indent(render_message(parents[turn], max_depth - 1), '> ')}\n{bodies[turn]}"

    expected_parents = [
        turn - 1 if turn and parent is None else parent
        for turn, parent in enumerate(parents)
    ]
    expected = [
        turns[start : start + 4]
        for turns in get_branches(expected_parents).values()
        for start in range(0, len(turns), 4)
    ]
    turn_order = [turn for turns in expected for turn in turns]
    rows = [(1, turn, "user", render_message(turn)) for turn in range(300)]
    with use_small_batches(spark):
        threaded_df = thread_messages(spark.createDataFrame(rows, MESSAGES_SCHEMA))
        pages = (
            format_conversations(threaded_df, page_messages=4, template="%s: %s ")
            .orderBy("branch", "page")
            .collect()
        )
    assert [page.turns for page in pages] == expected
    assert [parent for page in pages for parent in page.reply_to] == [
        expected_parents[turn] for turn in turn_order
    ]
    assert (
        "".join(page.text for page in pages).split()
        == " ".join(f"user: {bodies[turn]}" for turn in turn_order).split()
    )


def test_handles_nulls_duplicates_and_very_long_messages(spark):
    long_text = "\n".join(f"line {i}" for i in range(20_000))
    reply = textwrap.indent(long_text, ">") + "\n" + ">" * 50_000 + "\nYes."
    rows = [
        (None, 0, None, "Hello there."),
        (None, None, "user", "> Hello there.\nHi."),
        (None, 1, "user", None),
    ] * 2
    rows += [(1, 0, "user", long_text), (1, 1, "user", reply)]
    rows += [(2, 0, "user", "Same."), (2, 0, "assistant", "Same.")]
    assert run_threading(spark, rows) == [
        (None, 0, 0, None, "Hello there."),
        (None, 0, 1, 0, ""),
        (None, 2, 0, None, "Hello there."),
        (None, 2, None, 0, "Hi."),
        (1, 0, 0, None, long_text),
        (1, 0, 1, 0, "Yes."),
        (2, 0, 0, None, "Same."),
        (2, 0, 0, 0, "Same."),
    ]


def test_conversations_without_quotes_preserve_turn_order(spark, data_root):
    data_dir, expected = f"{data_root}/sf0.001", {}
    for row in (
        queries.read_table(spark, data_dir, "conversations").orderBy("turn").collect()
    ):
        expected[row.conv_id] = (
            expected.get(row.conv_id, "")
            + f"<|im_start|>{row.role}\n{row.text}<|im_end|>\n"
        )
    assert to_sorted_tuples(
        queries.formatted_conversations(spark, data_dir).select("conv_id", "text")
    ) == to_sorted_tuples(expected.items())

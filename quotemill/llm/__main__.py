from quotemill.cli import main, build_module_parser
from quotemill.llm import queries

if __name__ == "__main__":
    main(parser=build_module_parser(queries))

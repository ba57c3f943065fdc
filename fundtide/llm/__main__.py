from fundtide.llm.cli import main

main()
